"""Exactly-once ingestion of the live feed, with parsing, validation and routing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, unix_seconds, when
from pyspark.sql.streaming import DataStreamWriter

from crosspaths.functions.times import HOUR
from crosspaths.operators.events import EVENT_COLUMNS
from crosspaths.operators.validation import LOADED, validate_rows
from crosspaths.sources import schemas
from crosspaths.streaming.job import StreamJob, deduplicate_messages

ON_TIME = "on_time"
LATE = "late"
REJECTED = "rejected"
LATE_AFTER = HOUR

_ROUTED_SCHEMA = (
    f"record_id bigint, sent_at timestamp, {schemas.EVENTS}, "
    "verdict string, raw_ts string, raw_kind string, route string"
)


def route_messages(feed: DataFrame) -> DataFrame:
    """Parse messages and assign a ``route``; rejected rows retain ``verdict`` and raw values."""
    is_rejected = col("verdict") != LOADED
    is_late = unix_seconds("sent_at") - LATE_AFTER > col("ts")
    return validate_rows(feed).select(
        "record_id",
        "sent_at",
        *EVENT_COLUMNS,
        *(
            when(is_rejected, col(c)).alias(c)
            for c in ("verdict", "raw_ts", "raw_kind")
        ),
        when(is_rejected, REJECTED)
        .when(is_late, LATE)
        .otherwise(ON_TIME)
        .alias("route"),
    )


class FeedIngest(StreamJob):
    """Writes messages to a Parquet file sink partitioned by route (``messages/route=...``)."""

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        routed = route_messages(deduplicate_messages(stream))
        sink = routed.writeStream.format("parquet").partitionBy("route")
        return sink.option("path", f"{self.path}/messages")

    def result(self) -> DataFrame:
        return self.spark.read.schema(_ROUTED_SCHEMA).parquet(f"{self.path}/messages")
