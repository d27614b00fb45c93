"""Maintain the latest record per person from late, duplicate and corrected case reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crosspaths.operators.reports import (
    RECORD_SCHEMA,
    case_records,
    confirmed_cases,
    is_valid_report,
    merge_records,
)
from crosspaths.sources import schemas
from crosspaths.sources.csv_files import write_seed_list
from crosspaths.sources.filesystem import published
from crosspaths.sources.stored_table import StoredTable


class CaseRegistry:
    """Persisted case ``records``, plus ``rejected`` reports that lack a person id or status."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.records = StoredTable(
            spark,
            f"{path}/records",
            RECORD_SCHEMA,
            key=["person_id"],
            bucket_by=["person_id"],
        )
        self.rejected = StoredTable(
            spark, f"{path}/rejected", schemas.CASE_REPORTS, key=["report_id"]
        )

    def apply(self, label: str, reports: DataFrame) -> None:
        """Upsert one delivery of reports, writing only the changed records.

        An older report never overwrites a newer one, so delivery order does not matter and
        replayed reports have no effect, even under a new label.
        """
        self.rejected.upsert(label, reports.filter(~is_valid_report()).distinct())
        existing = self.records.lookup(reports)
        merged = merge_records(case_records(reports).unionByName(existing))
        self.records.upsert(label, merged.subtract(existing))

    def write_infected_list(self, path: str) -> None:
        """Write the currently confirmed cases to the new directory ``path`` for the tracing job."""
        with published(self.spark, path) as staging_dir:
            write_seed_list(confirmed_cases(self.records.read()), staging_dir)
