"""Timeline heads: the event count and latest timestamp per timeline, for incremental updates.

An event after a timeline's latest timestamp cannot change any completed stay, and the count's
parity determines whether it closes an open stay or starts a new one. A job that stores this state
therefore only needs to read a timeline's history when an event arrives late.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, coalesce, col, lit, size

from crosspaths.operators.events import TIMELINE_KEYS
from crosspaths.sources.stored_table import StoredTable


def open_heads_table(
    spark: SparkSession, path: str, n_buckets: int | None = None
) -> StoredTable:
    """Open the heads table, bucketed by station and compacted often as every delivery reads it."""
    return StoredTable(
        spark,
        path,
        "station_id string, person_id string, n_times bigint, last_ts bigint",
        key=TIMELINE_KEYS,
        totals={"n_times": F.sum, "last_ts": F.max},
        bucket_by=["station_id"],
        n_buckets=n_buckets,
        compact_after=4,
    )


def events_to_heads(events: DataFrame) -> DataFrame:
    """Convert timestamped events to increments for the heads table."""
    return events.select(
        *TIMELINE_KEYS, lit(1).alias("n_times"), col("ts").alias("last_ts")
    )


def runs_to_heads(runs: DataFrame) -> DataFrame:
    """Convert runs of timestamped events to increments for the heads table."""
    n_times = size("times").alias("n_times")
    last_ts = array_max("times").alias("last_ts")
    return runs.select(*TIMELINE_KEYS, n_times, last_ts)


def merge_timeline_heads(heads: DataFrame, new_times: DataFrame) -> DataFrame:
    """Return the current head and earliest new timestamp (``new_from``) for each timeline.

    Includes timelines from either input and aggregates multiple rows for the same head. Any
    additional columns must be constant within a timeline.
    """
    incoming = new_times.withColumnRenamed("ts", "new_from")
    df = heads.unionByName(incoming, allowMissingColumns=True)
    return df.groupBy(*TIMELINE_KEYS).agg(
        coalesce(F.sum("n_times"), lit(0)).alias("n_times"),
        F.max("last_ts").alias("last_ts"),
        *(
            F.min(name).alias(name)
            for name in df.drop(*TIMELINE_KEYS, "n_times", "last_ts").columns
        ),
    )


def has_late_event() -> Column:
    """Return whether a ``merge_timeline_heads`` row has an out-of-order event. Never null."""
    return coalesce(col("new_from") < col("last_ts"), lit(False))


def open_entries(timelines: DataFrame) -> DataFrame:
    """Return ``(station_id, person_id, ts)`` for each timeline's last event, if it is unpaired."""
    unpaired = timelines.filter(col("n_times") % 2 == 1)
    return unpaired.select(*TIMELINE_KEYS, col("last_ts").alias("ts"))
