"""Phone movements between consecutive stations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from crosspaths.operators.events import entries
from crosspaths.operators.scan import NextNonNull, ordered_scan
from crosspaths.operators.skew import HotKeys, find_hot_keys, deduplicate_hot_keys


def moves(events: DataFrame, hot: HotKeys | None = None) -> DataFrame:
    """Pair each person's consecutive entries where the station changes.

    Entries are ordered by timestamp, then station.
    Returns ``(person_id, from_station_id, to_station_id, from_ts, to_ts)``.
    """
    hot = hot or find_hot_keys(events)
    entry_pairs = ordered_scan(
        deduplicate_hot_keys(entries(events), hot.people),
        ["person_id"],
        ["ts", "station_id"],
        hot.people,
        to_station_id=NextNonNull("station_id"),
        to_ts=NextNonNull("ts"),
    )
    return entry_pairs.filter(col("to_station_id") != col("station_id")).select(
        "person_id",
        col("station_id").alias("from_station_id"),
        "to_station_id",
        col("ts").alias("from_ts"),
        "to_ts",
    )


def move_counts(events: DataFrame) -> DataFrame:
    """Return the movement graph as ``(source, target, weight)`` edges, weighted by move count."""
    return (
        moves(events)
        .groupBy(
            col("from_station_id").alias("source"), col("to_station_id").alias("target")
        )
        .agg(count("*").alias("weight"))
    )
