"""Track each phone's last known station and whether it is still there."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, struct

from crosspaths.functions.parsing import ENTRY
from crosspaths.operators.events import (
    filter_entries_and_exits,
    drop_null_ids,
    normalize_events,
)
from crosspaths.sources.stored_table import StoredTable
from crosspaths.streaming.job import UpsertJob


class CurrentPresence(UpsertJob):
    """Maintains ``(person_id, station_id, last_ts, inside)`` from each phone's latest event.

    Timestamp ties prefer an entry over an exit, as in a handover, and then the lowest station ID.
    Duplicates cannot change the latest event, so state holds one row per phone and no message IDs.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        self.phones = StoredTable(
            spark,
            f"{path}/phones",
            "person_id string, station_id string, last_ts bigint, inside boolean",
            key=["person_id"],
            bucket_by=["person_id"],
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        # Bitwise NOT reverses the timestamp order and, unlike negation, cannot overflow.
        latest = F.min(struct(bitwise_not("ts").alias("age"), "kind", "station_id"))
        return (
            filter_entries_and_exits(drop_null_ids(normalize_events(stream)))
            .groupBy("person_id")
            .agg(
                latest["station_id"].alias("station_id"),
                F.max("ts").alias("last_ts"),
                (latest["kind"] == ENTRY).alias("inside"),
            )
        )

    def apply(self, label: str, batch: DataFrame) -> None:
        self.phones.upsert(label, batch)

    def result(self) -> DataFrame:
        return self.phones.read()
