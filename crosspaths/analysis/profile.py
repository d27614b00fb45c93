"""Profile the presence log and case list before tracing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, count, count_if

from crosspaths.operators.events import (
    TIMELINE_KEYS,
    exposed_stations,
    drop_null_person_ids,
    seed_events,
    with_case_flag,
)


def preview(df: DataFrame, n: int = 20, order_by: Sequence[str] = ()) -> DataFrame:
    """Return the first ``n`` rows; deterministic only if ``order_by`` defines a total order."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)


def time_extent(events: DataFrame) -> DataFrame:
    """Return one row with the earliest and latest non-null timestamps, including outliers."""
    return events.agg(F.min("ts").alias("min_ts"), F.max("ts").alias("max_ts"))


def count_exposed_stations(case_events: DataFrame) -> DataFrame:
    """Return one row with the number of stations visited by cases; null counts as one station."""
    return exposed_stations(case_events).agg(count("*").alias("n_stations"))


def _summarize_timelines(events: DataFrame) -> DataFrame:
    return events.groupBy(*TIMELINE_KEYS).agg(
        count("*").alias("n_rows"),
        F.min("ts").alias("min_ts"),
        F.max("ts").alias("max_ts"),
    )


def profile_stations(events: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return row, person and case counts and the time range for each station in the log."""
    timelines = with_case_flag(_summarize_timelines(events), seeds)
    return timelines.groupBy("station_id").agg(
        F.sum("n_rows").alias("n_rows"),
        count("person_id").alias("n_people"),
        count_if("is_case").alias("n_cases"),
        bool_or("is_case").alias("exposed"),
        F.min("min_ts").alias("min_ts"),
        F.max("max_ts").alias("max_ts"),
    )


def audit_case_list(events: DataFrame, seeds: DataFrame) -> DataFrame:
    """Count how often each case is listed and summarize their activity in the log.

    A case with ``n_rows`` of 0 cannot be traced, often because the id contains stray whitespace.
    """
    seed_counts = (
        drop_null_person_ids(seeds)
        .groupBy("person_id")
        .agg(count("*").alias("n_listed"))
    )
    event_stats = (
        _summarize_timelines(seed_events(events, seeds))
        .groupBy("person_id")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            count("*").alias("n_stations"),
            F.min("min_ts").alias("first_ts"),
            F.max("max_ts").alias("last_ts"),
        )
    )
    return seed_counts.join(event_stats, "person_id", "left").fillna(
        {"n_rows": 0, "n_stations": 0}
    )
