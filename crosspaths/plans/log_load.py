"""Load CSV logs into a typed, date-partitioned table and quarantine invalid rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, lit

from crosspaths.operators.joins import anti_join, flag_matching, lookup
from crosspaths.operators.validation import (
    LOADED,
    validate_rows,
    unusable_rows,
    usable_rows,
)
from crosspaths.sources import schemas
from crosspaths.sources.csv_files import LogFiles, read_presence_log
from crosspaths.sources.digests import FILE_METADATA_SCHEMA, read_file_metadata
from crosspaths.sources.filesystem import to_literal_path
from crosspaths.sources.scratch import materialize_with_count, release
from crosspaths.sources.stored_table import StoredTable

FILES_PER_LOAD = 10_000


class LoadedLog:
    """Typed ``events`` and a ``quarantine`` table of invalid raw rows, under one directory.

    ``files`` tracks the size and modification time of every ingested file, so daily loads of the
    same directory read only new or modified files. Each load records its files first, so an
    interrupted load is completed by the next one.

    A backlog is ingested in batches of ``files_per_load`` files. This limits both the number of
    paths collected to the driver and the work lost to an interruption.
    """

    def __init__(
        self, spark: SparkSession, path: str, files_per_load: int = FILES_PER_LOAD
    ) -> None:
        if files_per_load < 1:
            raise ValueError("a load must take at least one file")
        self.spark = spark
        self._files_per_load = files_per_load
        metadata_schema = "file string, event_date date"
        self.events = StoredTable(
            spark,
            f"{path}/events",
            f"{schemas.EVENTS}, {metadata_schema}",
            partition_by="event_date",
        )
        self.quarantine = StoredTable(
            spark,
            f"{path}/quarantine",
            f"{schemas.RAW_LOG}, verdict string, {metadata_schema}",
            bucket_by=["file"],
        )
        self.files = StoredTable(
            spark,
            f"{path}/files",
            f"{FILE_METADATA_SCHEMA}, multiline boolean, loaded_before boolean",
            key=["file"],
        )

    def load(self, log: LogFiles) -> None:
        """Ingest new files and replace the rows of modified files. Rows are not deduplicated."""
        self._finish_last_load(log.strict)
        source_files = read_file_metadata(self.spark, log.path)
        loaded_files = self.files.read()
        new_or_modified = anti_join(source_files, loaded_files, *source_files.columns)
        pending, n_pending = materialize_with_count(
            flag_matching(new_or_modified, loaded_files, "file", name="loaded_before"),
            "due-files",
        )
        for _ in range(0, n_pending, self._files_per_load):
            remaining = anti_join(pending, self.files.read(), *source_files.columns)
            # Batch modified files together, since any load containing one must scan stored rows.
            batch = remaining.orderBy("loaded_before", "file").limit(
                self._files_per_load
            )
            label = f"load-{self.files.n_changes + 1}"
            self.files.upsert(label, batch.withColumn("multiline", lit(log.multiline)))
            self._finish_last_load(log.strict)
        release(pending)

    def _finish_last_load(self, strict: bool) -> None:
        label = f"load-{self.files.n_changes}"
        if not self.files.n_changes or self.quarantine.has(label):
            return
        files = self.files.changes(label)
        file_rows = files.collect()
        paths = (to_literal_path(row["file"]) for row in file_rows)
        raw_log = read_presence_log(
            self.spark,
            *paths,
            strict=strict,
            multiline=file_rows[0]["multiline"],
            with_file=True,
        )
        for table, select_rows in (
            (self.events, usable_rows),
            (self.quarantine, unusable_rows),
        ):
            df = select_rows(validate_rows(raw_log), "file")
            if any(row["loaded_before"] for row in file_rows):
                _replace_file_rows(table, label, files.select("file"), df)
            else:
                table.append(label, df)

    def summary(self) -> DataFrame:
        """Count stored rows and distinct people per ``verdict`` and ``event_date``."""
        columns = ["verdict", "event_date", "person_id"]
        loaded = self.events.read().withColumn("verdict", lit(LOADED)).select(columns)
        return (
            loaded.unionByName(self.quarantine.read().select(columns))
            .groupBy("verdict", "event_date")
            .agg(
                count("*").alias("n_rows"),
                count_distinct("person_id").alias("n_people"),
            )
        )


def _replace_file_rows(
    table: StoredTable, label: str, files: DataFrame, new_df: DataFrame
) -> None:
    """Replace the rows loaded from ``files`` with ``new_df``, rewriting only affected buckets."""
    stale_df = lookup(table.read(), files, "file", "left_semi")
    buckets = table.buckets_of(stale_df.unionByName(new_df))
    unchanged_df = lookup(table.read(buckets), files, "file", "left_anti")
    table.replace(label, unchanged_df.unionByName(new_df), buckets)
