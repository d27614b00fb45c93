"""Access to the directory of Parquet input tables used by the built-in queries."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from crosspaths.operators.events import normalize_events, seed_events
from crosspaths.sources import schemas


@dataclass(frozen=True)
class Tables:
    """Reads the tables at ``<folder>/<name>.parquet`` with their declared schemas."""

    spark: SparkSession
    folder: str

    def _read(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}.parquet")

    @property
    def presence_log(self) -> DataFrame:
        """The primary carrier's raw export, as four string columns."""
        return self._read("presence_log", schemas.RAW_LOG)

    @property
    def events(self) -> DataFrame:
        """``presence_log`` with timestamps and event kinds parsed."""
        return normalize_events(self.presence_log)

    @property
    def infected_list(self) -> DataFrame:
        """The person IDs (phones) of known cases."""
        return self._read("infected_list", schemas.ID_LIST)

    @property
    def case_events(self) -> DataFrame:
        """``events`` filtered to the people in ``infected_list``."""
        return seed_events(self.events, self.infected_list)

    @property
    def log_lines(self) -> DataFrame:
        """A second carrier's unparsed log files, one row per line."""
        return self._read("log_lines", schemas.LOG_LINES)

    @property
    def presence_feed(self) -> DataFrame:
        """Incremental messages sent by the primary carrier after its export."""
        return self._read("presence_feed", schemas.FEED)

    @property
    def case_reports(self) -> DataFrame:
        """Case reports from the health office; later reports supersede earlier ones."""
        return self._read("case_reports", schemas.CASE_REPORTS)

    @property
    def test_results(self) -> DataFrame:
        """Screening test results."""
        return self._read("test_results", schemas.TEST_RESULTS)

    @property
    def stations(self) -> DataFrame:
        """The station dimension table, one row per ``station_id``."""
        return self._read("stations", schemas.STATIONS)
