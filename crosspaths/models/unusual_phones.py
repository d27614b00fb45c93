"""Detect phones with anomalous movement, such as fleet devices and shared or cloned numbers."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    greatest,
    hypot,
    lit,
    log1p,
    percentile,
    sqrt,
    struct,
    when,
)

from crosspaths.analysis.quality import compute_stay_overlap_time
from crosspaths.functions.times import HOUR, hour_of_day, is_plausible
from crosspaths.operators.events import TIMELINE_KEYS
from crosspaths.operators.joins import lookup
from crosspaths.operators.moves import moves
from crosspaths.operators.skew import find_hot_keys
from crosspaths.operators.stays import PAIRED, repaired_stays
from crosspaths.sources.scratch import materialize_with_metrics

# Maps each feature to the reason reported when it contributes most to the anomaly score.
ANOMALY_FEATURES = {
    "n_events": "many_events",
    "n_stations": "many_stations",
    "n_night_moves": "moves_at_night",
    "n_impossible_moves": "impossible_speed",
    "conflict_hours": "two_places_at_once",
}

_SLEEPING_HOURS = (0, 4)
_MAX_METRES_PER_SECOND = 50

# A stationary phone can be handed over between stations this far apart.
_HANDOVER_METRES = 1_000

# Features are binned on a log scale so that exact quartiles are cheap to compute. The minimum
# spread stops a single odd event from inflating the score when a feature is zero for most phones.
_BINS_PER_LOG_UNIT = 20
_MIN_SPREAD = 0.5


def build_movement_features(events: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute the ``ANOMALY_FEATURES`` for every phone in the log."""
    hot = find_hot_keys(events)
    plausible_events = events.filter(is_plausible(col("ts")))
    volume_features = (
        events.filter(col("person_id").isNotNull())
        .groupBy(*TIMELINE_KEYS)
        .count()
        .groupBy("person_id")
        .agg(F.sum("count").alias("n_events"), count("station_id").alias("n_stations"))
    )

    positions = stations.select(
        "station_id", *(col(c).cast("double") for c in ("x_m", "y_m"))
    )
    phone_moves = moves(plausible_events, hot)
    for endpoint in ("from", "to"):
        keyed_moves = phone_moves.withColumn(
            "station_id", col(f"{endpoint}_station_id")
        )
        endpoint_positions = positions.toDF(
            "station_id", f"{endpoint}_x", f"{endpoint}_y"
        )
        phone_moves = lookup(keyed_moves, endpoint_positions, "station_id", "left", hot)
    distance_m = hypot(col("to_x") - col("from_x"), col("to_y") - col("from_y"))
    max_distance_m = _HANDOVER_METRES + _MAX_METRES_PER_SECOND * (
        col("to_ts") - col("from_ts")
    )
    travel_features = phone_moves.groupBy("person_id").agg(
        count_if(hour_of_day(col("to_ts")).between(*_SLEEPING_HOURS)).alias(
            "n_night_moves"
        ),
        count_if(distance_m > max_distance_m).alias("n_impossible_moves"),
    )

    stays = repaired_stays(plausible_events, hot).filter(col("status") == PAIRED)
    conflicts = compute_stay_overlap_time(
        stays.withColumn("copies", lit(1).cast("bigint")), hot
    ).select("person_id", (col("conflict_seconds") / HOUR).alias("conflict_hours"))
    return (
        volume_features.join(travel_features, "person_id", "left")
        .join(conflicts, "person_id", "left")
        .fillna(0)
    )


def unusual_phone_scores(events: DataFrame, stations: DataFrame) -> DataFrame:
    """Return each phone's anomaly ``score``, its main ``reason`` and the underlying features.

    For each feature, a phone's excess is its distance above the upper quartile of all phones, in
    interquartile ranges. The score is the L2 norm of the excesses. A typical phone scores 0 and
    has a null reason; a score above 3 warrants review.
    """

    def binned_quartiles(feature: str) -> Column:
        return percentile(ceil(log1p(feature) * _BINS_PER_LOG_UNIT), [0.25, 0.75])

    phone_features, quartiles = materialize_with_metrics(
        build_movement_features(events, stations),
        "signs",
        **{feature: binned_quartiles(feature) for feature in ANOMALY_FEATURES},
    )

    def scaled_excess(feature: str) -> Column:
        q1, q3 = (
            bin_no / _BINS_PER_LOG_UNIT for bin_no in quartiles[feature] or (0, 0)
        )
        return greatest((log1p(feature) - q3) / max(q3 - q1, _MIN_SPREAD), lit(0.0))

    score = sqrt(
        reduce(
            operator.add, (scaled_excess(feature) ** 2 for feature in ANOMALY_FEATURES)
        )
    )
    top_feature = greatest(
        *(
            struct(scaled_excess(feature).alias("excess"), lit(reason).alias("reason"))
            for feature, reason in ANOMALY_FEATURES.items()
        )
    )
    return phone_features.select(
        "person_id",
        score.alias("score"),
        when(score > 0, top_feature["reason"]).alias("reason"),
        *ANOMALY_FEATURES,
    )
