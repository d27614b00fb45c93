"""Count entries and exits per station and hour from the live feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from crosspaths.functions.parsing import ENTRY
from crosspaths.functions.times import hour_number
from crosspaths.operators.events import (
    EVENT_COLUMNS,
    filter_entries_and_exits,
    normalize_events,
    with_case_flag,
)
from crosspaths.sources.stored_table import StoredTable
from crosspaths.streaming.job import UpsertJob, deduplicate_messages

_STATION_HOUR_KEY = ["station_id", "hour_no"]


class StationTraffic(UpsertJob):
    """Maintains hourly counts by event time, so a late event updates the hour it occurred in.

    Hourly windows never close, so counts are kept in the stored table instead of streaming state.
    Each batch only appends its hourly increments and does not read previously stored counts.
    """

    def __init__(self, spark: SparkSession, path: str, seeds: DataFrame) -> None:
        super().__init__(spark, path)
        self.seeds = seeds
        self.hours = StoredTable(
            spark,
            f"{path}/hours",
            "station_id string, hour_no bigint, "
            "n_entries bigint, n_exits bigint, n_case_entries bigint",
            key=_STATION_HOUR_KEY,
            totals=dict.fromkeys(["n_entries", "n_exits", "n_case_entries"], F.sum),
            bucket_by=["station_id"],
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return filter_entries_and_exits(
            normalize_events(deduplicate_messages(stream))
        ).select(EVENT_COLUMNS)

    def apply(self, label: str, batch: DataFrame) -> None:
        is_entry = col("kind") == ENTRY
        flags = {
            "n_entries": is_entry,
            "n_exits": ~is_entry,
            "n_case_entries": is_entry & col("is_case"),
        }
        events = batch.withColumn("hour_no", hour_number(col("ts")))
        increments = with_case_flag(events, self.seeds).select(
            *_STATION_HOUR_KEY,
            *(flag.cast("bigint").alias(name) for name, flag in flags.items()),
        )
        self.hours.append(label, increments)

    def result(self) -> DataFrame:
        return self.hours.read()
