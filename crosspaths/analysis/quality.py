"""Data quality checks for log defects that cause missed or false contacts in a trace."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    count,
    get,
    lead,
    lit,
    size,
    stack,
    when,
)

from crosspaths.functions.csv_fields import is_blank, split_fields
from crosspaths.functions.evaluation import prevent_filter_pushdown
from crosspaths.functions.parsing import is_known_kind, parse_kind, parse_time
from crosspaths.functions.times import (
    DAY,
    int_div,
    is_plausible,
    seconds_between,
    sum_seconds,
)
from crosspaths.operators.events import (
    EVENT_COLUMNS,
    TIMELINE_KEYS,
    drop_null_ids,
    normalize_events,
    drop_null_timestamps,
)
from crosspaths.operators.joins import flag_matching
from crosspaths.operators.scan import NextNonNull, RunningSum, ordered_scan
from crosspaths.operators.skew import HotKeys, find_hot_keys
from crosspaths.operators.stays import counted_stays


def build_log_quality_report(raw_log: DataFrame, stations: DataFrame) -> DataFrame:
    """Count each type of defect per station and flag whether the station is ``registered``.

    Duplicates are detected on the raw text. A row can count towards several defect types.
    """

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("copies")).otherwise(0))

    metrics = {
        "n_rows": F.sum("copies"),
        "n_repeats": F.sum(col("copies") - 1),
        "n_bad_time": count_rows_where(col("ts").isNull()),
        "n_bad_kind": count_rows_where(~is_known_kind(col("kind"))),
        "n_no_person": count_rows_where(col("person_id").isNull()),
    }
    timeline_metrics = (
        normalize_events(raw_log.groupBy(EVENT_COLUMNS).agg(count("*").alias("copies")))
        .groupBy(*TIMELINE_KEYS)
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
    )
    report = timeline_metrics.groupBy("station_id").agg(
        *(F.sum(name).alias(name) for name in metrics),
        F.sum((col("n_rows") - col("n_bad_time")) % 2).alias("n_odd_timelines"),
    )
    return flag_matching(report, stations, "station_id", name="registered")


def find_malformed_lines(lines: DataFrame) -> DataFrame:
    """Return malformed raw lines for the carrier to correct, each with its first ``problem``."""
    fields = col("fields")
    n_expected_fields = len(EVENT_COLUMNS)
    problem = (
        when(size(fields) < n_expected_fields, "too_few_fields")
        .when(size(fields) > n_expected_fields, "too_many_fields")
        .when(array_contains(fields, ""), "empty_field")
        .when(parse_time(get(fields, 1)).isNull(), "bad_time")
        .when(~is_known_kind(parse_kind(get(fields, 2))), "bad_kind")
    )
    return (
        lines.filter(~is_blank(col("line")))
        .withColumn("fields", prevent_filter_pushdown(split_fields(col("line"))))
        .withColumns({"problem": problem, "n_fields": size(fields)})
        .filter(col("problem").isNotNull())
        .select("file_name", "line_no", "problem", "n_fields", "line")
    )


def find_station_gaps(events: DataFrame, threshold_seconds: int = DAY) -> DataFrame:
    """Find gaps longer than ``threshold_seconds`` between a station's plausible timestamps.

    Such a gap cannot fit inside a time bucket of that length, so each bucket is aggregated to its
    min and max timestamp before sorting.
    """
    time_buckets = (
        drop_null_timestamps(events)
        .filter(col("station_id").isNotNull() & is_plausible(col("ts")))
        .groupBy("station_id", int_div(col("ts"), threshold_seconds).alias("period"))
        .agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    )
    next_ts = lead("first_ts").over(Window.partitionBy("station_id").orderBy("period"))
    return (
        time_buckets.select(
            "station_id", col("last_ts").alias("start_ts"), next_ts.alias("end_ts")
        )
        .withColumn("gap_seconds", col("end_ts") - col("start_ts"))
        .filter(col("gap_seconds") > threshold_seconds)
    )


def compute_stay_overlap_time(stays: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Compute each person's time at two or more stations at once, given counted stays.

    A person's stays at one station overlap by at most an instant, so any interval with two active
    stays involves two stations. A sweep line is therefore enough, with no pairwise comparison.
    """
    endpoints = stack(
        lit(2), "enter_ts", lit(1), "copies", "exit_ts", lit(-1), lit(0).cast("bigint")
    )
    running_counts = ordered_scan(
        stays.select("person_id", endpoints.alias("ts", "change", "n_begun")),
        ["person_id"],
        ["ts"],
        hot_keys.people,
        n_running=RunningSum("change"),
        next_ts=NextNonNull("ts"),
    )
    in_conflict = (col("n_running") >= 2) & (col("next_ts") > col("ts"))
    overlap_seconds = when(
        in_conflict, seconds_between(col("ts"), col("next_ts"))
    ).otherwise(0)
    return running_counts.groupBy("person_id").agg(
        sum_seconds(overlap_seconds).alias("conflict_seconds"),
        F.min(when(in_conflict, col("ts"))).alias("first_ts"),
        F.sum("n_begun").alias("n_stays"),
    )


def find_conflicting_stays(events: DataFrame) -> DataFrame:
    """Find phones at two stations at once, a sign of mispaired events, clock skew or cloning."""
    hot_keys = find_hot_keys(events)
    overlaps = compute_stay_overlap_time(
        counted_stays(drop_null_ids(events), hot_keys), hot_keys
    )
    return overlaps.filter(col("conflict_seconds") > 0)
