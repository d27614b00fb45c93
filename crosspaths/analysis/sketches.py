"""Approximate aggregates from fixed-size, mergeable sketches that scale to any station size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    when,
    xxhash64,
)

from crosspaths.functions.times import day_number
from crosspaths.operators.events import (
    TIMELINE_KEYS,
    exposed_station_events,
    exposed_stations,
    drop_null_ids,
    seed_events,
    drop_null_timestamps,
)
from crosspaths.operators.joins import join_on, salted_lookup
from crosspaths.operators.stays import stay_length, visitor_stays
from crosspaths.sources.scratch import materialize, materialize_with_metrics

# 2**13 HyperLogLog registers: a standard error of about 1.1% in at most 4 kB.
_HLL_PRECISION = 13

# The relative rank error of a reported quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 1_000
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# The quantile sketch stores doubles, which lose integer precision above this limit.
# Nanosecond timestamps can produce stay lengths that exceed it.
_DOUBLE_PRECISION_LIMIT = 2**53


def _build_person_sketch() -> Column:
    # Hash the id first: the sketch ignores empty strings, which are valid ids.
    return hll_sketch_agg(xxhash64("person_id"), _HLL_PRECISION).alias("sketch")


def _estimate_distinct_people() -> Column:
    return hll_sketch_estimate(hll_union_agg("sketch")).alias("n_people")


def build_daily_visitor_sketches(events: DataFrame) -> DataFrame:
    """Build one HLL ``sketch`` of visitors per ``station_id`` and ``day_no``, for storage."""
    return (
        drop_null_timestamps(drop_null_ids(events))
        .groupBy("station_id", day_number(col("ts")).alias("day_no"))
        .agg(_build_person_sketch())
    )


def estimate_total_visitors(sketches: DataFrame) -> DataFrame:
    """Estimate distinct visitors per station across all the given daily sketches."""
    return sketches.groupBy("station_id").agg(_estimate_distinct_people())


def approx_distinct_visitors(sketches: DataFrame) -> DataFrame:
    """Estimate distinct visitors per station and day, plus station totals with null ``day_no``."""
    daily_counts = sketches.select(
        "station_id", "day_no", hll_sketch_estimate("sketch").alias("n_people")
    )
    return daily_counts.unionByName(
        estimate_total_visitors(sketches), allowMissingColumns=True
    )


def approx_stay_quantiles(events: DataFrame) -> DataFrame:
    """Return each station's stay count and approximate p50, p90 and p99 stay lengths."""
    lengths = visitor_stays(drop_null_ids(events)).select(
        "station_id", stay_length().alias("length")
    )
    quantiles = percentile_approx(
        "length", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    estimates, metrics = materialize_with_metrics(
        lengths.groupBy("station_id").agg(
            count("*").alias("n_stays"),
            *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
        ),
        "stay-quantiles",
        n_inexact=count_if(greatest(*_QUANTILES) >= _DOUBLE_PRECISION_LIMIT),
    )
    return (
        _restore_exact_lengths(estimates, lengths)
        if metrics["n_inexact"]
        else estimates
    )


def _restore_exact_lengths(estimates: DataFrame, lengths: DataFrame) -> DataFrame:
    """Replace estimates that lost precision in the sketch with the matching exact stay lengths."""

    def resolve_exact_length(name: str) -> Column:
        matches_estimate = col("length").cast("double") == col(name).cast("double")
        return coalesce(
            F.min(when(matches_estimate, col("length"))), F.min(name)
        ).alias(name)

    large_lengths = lengths.filter(col("length") >= _DOUBLE_PRECISION_LIMIT)
    return (
        join_on(estimates, large_lengths, ["station_id"], "left")
        .groupBy("station_id", "n_stays")
        .agg(*map(resolve_exact_length, _QUANTILES))
    )


def approx_case_reach(events: DataFrame, seeds: DataFrame) -> DataFrame:
    """Estimate the number of distinct people co-located with each case.

    Merges the sketches of the case's stations, so a hub adds one sketch, not one row per visitor.
    """
    visits = drop_null_ids(events).select(*TIMELINE_KEYS)
    case_visits = materialize(seed_events(visits, seeds).distinct(), "case-visits")
    stations = materialize(exposed_stations(case_visits), "exposed-stations")
    sketches = (
        exposed_station_events(visits, stations)
        .groupBy("station_id")
        .agg(_build_person_sketch())
    )
    return (
        salted_lookup(case_visits, sketches, ["station_id"], col("person_id"))
        .groupBy(col("person_id").alias("case_id"))
        .agg(count("*").alias("n_stations"), _estimate_distinct_people())
    )
