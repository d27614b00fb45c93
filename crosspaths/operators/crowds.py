"""Count the people present during each of many time spans, without a pairwise join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    explode,
    least,
    length,
    lit,
    sequence,
    stack,
    struct,
    when,
)

from crosspaths.operators.scan import (
    RunningSum,
    Total,
    ordered_scan,
    materialize_if_skewed,
)
from crosspaths.operators.skew import HotKeys
from crosspaths.operators.stays import with_neighbours


def to_distinct_person_stays(
    stays: DataFrame, hot: HotKeys, weight_col: str
) -> DataFrame:
    """Weight stays so that ``with_overlap_sums`` counts the distinct people in each span.

    Each counted stay has weight 1. The gap before it has weight -1 and swapped endpoints, so it
    only applies to a span that contains the whole gap and thus overlaps the stays on both sides.
    """
    stay_and_gap = stack(lit(2), "exit_ts", lit(1), "previous_exit_ts", lit(-1))
    return (
        with_neighbours(materialize_if_skewed(stays, hot.timelines), hot)
        .select("station_id", "enter_ts", stay_and_gap.alias("exit_ts", weight_col))
        .filter(col("exit_ts").isNotNull())
    )


def with_overlap_sums(
    spans: DataFrame, stays: DataFrame, weight_cols: Sequence[str], hot: HotKeys
) -> DataFrame:
    """Add to each span the sums of the non-null ``weight_cols`` over its overlapping stays.

    A stay overlaps a span at the same station if ``enter_ts <= to_ts`` and ``exit_ts >= from_ts``.

    The first scan ranks a station's spans by start time and counts, for each stay, the spans that
    start by its exit. That count exceeds the rank of exactly those spans, and the first hex digit
    where count and rank differ assigns each such pair to one of a few prefix groups. A second scan
    within each group sums the weights of the stays entered by each span's end. A stay belongs to
    at most one group per digit.
    """
    weight_sums = [F.sum(name).alias(name) for name in weight_cols]
    is_stay, rank = col("is_stay"), col("rank")
    span_rows = spans.select(
        "station_id",
        col("from_ts").alias("ranked_at"),
        col("to_ts").alias("summed_at"),
        struct(*spans.columns).alias("span"),
        *(lit(0).alias(name) for name in weight_cols),
    )
    stays_and_spans = (
        stays.withColumnsRenamed({"exit_ts": "ranked_at", "enter_ts": "summed_at"})
        .groupBy("station_id", "ranked_at", "summed_at")
        .agg(*weight_sums)
        .unionByName(span_rows, allowMissingColumns=True)
        .withColumn("is_stay", col("span").isNull())
    )
    ranked = ordered_scan(
        materialize_if_skewed(stays_and_spans, hot.stations).withColumn(
            "one", (~is_stay).cast("int")
        ),
        ["station_id"],
        ["ranked_at", "is_stay"],
        hot.stations,
        rank=RunningSum("one"),
        n_spans=Total("one"),
    ).withColumn("rank", rank - col("one"))
    running_totals = ordered_scan(
        _explode_prefix_groups(materialize_if_skewed(ranked, hot.stations)),
        ["station_id", "digit_no", "prefix"],
        ["summed_at", "is_span"],
        hot.stations,
        **{name: RunningSum(name) for name in weight_cols},
    )
    return (
        running_totals.filter("is_span")
        .groupBy("span", rank)
        .agg(*weight_sums)
        .select("span.*", *weight_cols)
    )


def _explode_prefix_groups(ranked: DataFrame) -> DataFrame:
    """Per hex digit, assign stays to their rank prefix and spans to those with a higher last digit."""

    def hex_prefix(col_name: str) -> Column:
        return call_function("shiftright", col(col_name), 4 * col("digit_no"))

    is_stay = col("is_stay")
    rank_prefix = hex_prefix("rank")
    first_prefix = when(is_stay, rank_prefix).otherwise(rank_prefix + 1)
    last_prefix = when(is_stay, rank_prefix).otherwise(
        least(rank_prefix.bitwiseOR(15), hex_prefix("n_spans"))
    )
    digit_positions = sequence(lit(0), length(F.hex("n_spans")) - 1)
    return (
        ranked.withColumn("digit_no", explode(digit_positions))
        .filter((first_prefix <= last_prefix) & (first_prefix % 16 != 0))
        .withColumn("prefix", explode(sequence(first_prefix, last_prefix)))
        .withColumn("is_span", ~is_stay)
    )
