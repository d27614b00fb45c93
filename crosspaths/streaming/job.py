"""Shared streaming infrastructure: the file source, checkpointing and exactly-once updates.

No job uses a watermark: carriers send events and duplicates weeks late, and dropping an event can
hide a contact. Results are therefore independent of arrival time and micro-batch boundaries.
"""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from crosspaths.sources.scratch import materialize, scratch_scope


def read_inbox(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files that land in ``path``, regardless of file age."""
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def deduplicate_messages(feed: DataFrame) -> DataFrame:
    """Deduplicate messages by ``record_id`` across the full history of the stream."""
    return feed.dropDuplicates(["record_id"])


class StreamJob(ABC):
    """Base class for streaming jobs that store their outputs and checkpoint under ``path``.

    A job restarted with the same path resumes from the checkpoint.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path

    @abstractmethod
    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Apply the job's transformations and configure its sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the output committed so far."""

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Process the available data and stop, or trigger every ``interval`` (e.g. "1 minute")."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = self.writer(stream).option(
            "checkpointLocation", f"{self.path}/checkpoint"
        )
        return writer.trigger(**trigger).start()

    def catch_up(self, stream: DataFrame) -> None:
        """Process all available data and block until it is committed."""
        self.start(stream).awaitTermination()


class UpsertJob(StreamJob):
    """Base class for jobs that commit each micro-batch to stored tables, labelled by batch ID.

    Spark replays a failed batch with the same ID and rows, and tables skip labels that they have
    already committed. Together these guarantee exactly-once updates.
    """

    output_mode = "append"

    @abstractmethod
    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations."""

    @abstractmethod
    def apply(self, label: str, batch: DataFrame) -> None:
        """Commit one micro-batch of prepared rows."""

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        def commit(batch: DataFrame, batch_id: int) -> None:
            with scratch_scope(self.spark):
                # Consuming the whole batch exactly once lets Spark commit its state even on a
                # replay, and moves downstream work to the main session, where AQE is enabled.
                materialized = materialize(batch, "micro-batch", reader=self.spark)
                self.apply(f"micro-batch-{batch_id}", materialized)

        return (
            self.prepare(stream)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(commit)
        )
