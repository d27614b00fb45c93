"""Merge feed deliveries into a persisted table of deduplicated events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from crosspaths.operators.events import EVENT_COLUMNS
from crosspaths.operators.validation import validate_rows, unusable_rows, usable_rows
from crosspaths.plans.deliveries import Delivery, FeedJournal
from crosspaths.sources import schemas
from crosspaths.sources.stored_table import StoredTable

_LOG, _LOG_BATCH_NO = "log", 0


class MergedEvents:
    """Deduplicated ``events`` with their source batches, plus the ``rejected`` raw rows.

    The table is merge-on-read: a merge writes only its batch's events and never reads stored ones,
    even for late data. Duplicates are appended as increments and aggregated on read or during
    compaction. Date partitions contained in a single layer are read without a shuffle.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._journal = FeedJournal(spark, f"{path}/messages")
        self.events = StoredTable(
            spark,
            f"{path}/events",
            f"{schemas.EVENTS}, first_batch int, last_batch int, n_copies bigint, event_date date",
            key=[*EVENT_COLUMNS, "event_date"],
            totals={"first_batch": F.min, "last_batch": F.max, "n_copies": F.sum},
            partition_by="event_date",
        )
        self.rejected = StoredTable(
            spark,
            f"{path}/rejected",
            f"batch_no int, {schemas.RAW_LOG}, verdict string",
            partition_by="batch_no",
        )

    def start(self, raw_log: DataFrame) -> None:
        """Load the exported log as batch 0. Fails if a different log was already loaded."""
        validated_df = validate_rows(raw_log, allow_implausible=True)
        self.events.fill(_LOG, _get_batch_events(validated_df, _LOG_BATCH_NO))
        self.rejected.append(_LOG, _get_rejected_rows(validated_df, _LOG_BATCH_NO))

    def merge_feed(self, feed: DataFrame) -> None:
        """Merge all new messages batch by batch, with no cutoff for late messages or events."""
        for delivery in self._journal.deliveries(feed):
            if not self.events.has(delivery.label):
                self._merge(delivery)

    def _merge(self, delivery: Delivery) -> None:
        validated_df = validate_rows(delivery.messages, allow_implausible=True)
        self.rejected.append(
            delivery.label, _get_rejected_rows(validated_df, delivery.batch_no)
        )
        self.events.append(
            delivery.label, _get_batch_events(validated_df, delivery.batch_no)
        )


def _get_rejected_rows(validated_df: DataFrame, batch_no: int) -> DataFrame:
    return unusable_rows(validated_df).withColumn("batch_no", lit(batch_no))


def _get_batch_events(validated_df: DataFrame, batch_no: int) -> DataFrame:
    return usable_rows(validated_df).withColumns(
        {"first_batch": lit(batch_no), "last_batch": lit(batch_no), "n_copies": lit(1)}
    )
