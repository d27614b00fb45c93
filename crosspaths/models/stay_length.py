"""Estimate the duration of stays with a missing exit, using complete stays as training data."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    expm1,
    lit,
    log1p,
    rint,
    struct,
    when,
)

from crosspaths.functions.times import MAX_TS
from crosspaths.operators.events import TIMELINE_KEYS
from crosspaths.operators.joins import lookup, salted_lookup
from crosspaths.operators.stays import NO_ENTRY, NO_EXIT, PAIRED, stay_length
from crosspaths.sources.scratch import materialize, materialize_with_metrics

# Durations are binned on a log scale, about 5% apart. The median of the bins is exact and
# deterministic, and needs under a thousand counters regardless of a station's number of stays.
_BINS_PER_LOG_UNIT = 20

# Shrinkage prior: a coarser level's estimate has the weight of this many stays at the next level.
_PRIOR_STAYS = 0.5


@dataclass(frozen=True)
class StayLengths:
    """Predicted stay durations, with actual durations for held-out stays and the training median."""

    stays: DataFrame
    median_log_length: float

    @property
    def estimates(self) -> DataFrame:
        """Predictions as ``(station_id, person_id, enter_ts, held_out, predicted_seconds)``."""
        return self.stays.drop("log_length")

    def evaluate(self) -> dict[str, float | None]:
        """Return the held-out MAE of ln(1 + seconds) for the model and the median baseline."""

        def mean_absolute_error(log_estimate: Column) -> Column:
            return avg(F.abs(log_estimate - col("log_length")))

        metrics = self.stays.filter("held_out").agg(
            count("*").alias("n_held_out"),
            mean_absolute_error(log1p("predicted_seconds")).alias("model_error"),
            mean_absolute_error(lit(self.median_log_length)).alias("median_error"),
        )
        return metrics.first().asDict()


def estimate_stay_lengths(
    repaired: DataFrame, train_before_ts: int = MAX_TS
) -> StayLengths:
    """Estimate durations for stays that lack an exit or start at or after ``train_before_ts``.

    ``repaired`` is the output of ``repaired_stays``. Training uses the complete stays that ended
    before the cutoff. The estimate starts at their global median and is blended with the station
    median, then the person's median at that station. Levels with more stays get more weight.
    """
    log_length = when(col("status") == PAIRED, log1p(stay_length()))
    training_bin = when(
        col("exit_ts") < train_before_ts,
        rint(log_length * _BINS_PER_LOG_UNIT).cast("int"),
    )
    median = F.median("bin") / _BINS_PER_LOG_UNIT
    stays, metrics = materialize_with_metrics(
        repaired.filter(col("status") != NO_ENTRY).select(
            *TIMELINE_KEYS,
            "enter_ts",
            "status",
            log_length.alias("log_length"),
            training_bin.alias("bin"),
        ),
        "repaired-stays",
        median=median,
    )
    global_median = metrics["median"] or 0.0

    def compute_group_stats(name: str, *keys: str) -> DataFrame:
        weight = count("*") / (count("*") + _PRIOR_STAYS)
        stats = struct(median.alias("median"), weight.alias("trust"))
        return stays.dropna(subset="bin").groupBy(*keys).agg(stats.alias(name))

    to_predict = stays.filter(
        (col("status") == NO_EXIT) | (col("enter_ts") >= train_before_ts)
    )
    to_predict = salted_lookup(
        to_predict,
        compute_group_stats("own", *TIMELINE_KEYS),
        TIMELINE_KEYS,
        col("enter_ts"),
        "left",
    )
    to_predict = lookup(
        to_predict, compute_group_stats("local", "station_id"), "station_id", "left"
    )
    estimate = lit(global_median)
    for stats in (col("local"), col("own")):
        estimate += coalesce(stats["trust"] * (stats["median"] - estimate), lit(0.0))

    predictions = to_predict.select(
        *TIMELINE_KEYS,
        "enter_ts",
        (col("status") == PAIRED).alias("held_out"),
        expm1(estimate).alias("predicted_seconds"),
        "log_length",
    )
    return StayLengths(materialize(predictions, "stay-lengths"), global_median)
