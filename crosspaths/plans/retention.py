"""Data retention for stored stays: purge expired stays unless they are tracing evidence."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, collect_set, unix_date, when

from crosspaths.functions.times import DAY, utc_date
from crosspaths.operators.case_scan import CaseScan
from crosspaths.operators.coverage import is_exposed
from crosspaths.operators.events import EVENT_COLUMNS, with_case_flag
from crosspaths.operators.stays import visitor_stays
from crosspaths.sources import filesystem, schemas
from crosspaths.sources.digests import (
    compute_content_digest,
    compute_file_metadata_digest,
)
from crosspaths.sources.scratch import materialize, scratch_scope
from crosspaths.sources.stored_table import StoredTable


class StayArchive:
    """All ``stays`` from one log, partitioned by ``exit_date``."""

    def __init__(self, spark: SparkSession, path: str, events: DataFrame) -> None:
        self.spark = spark
        self.events = events
        self.stays = StoredTable(
            spark, path, f"{schemas.STAYS}, exit_date date", partition_by="exit_date"
        )

    def start(self) -> None:
        """Write all stays in the log, unless an earlier run already did.

        Fails if the archive was built from a different log, since a purge would delete stays whose
        evidence is missing from this one. Unchanged files are detected from their metadata alone.
        """
        marker_path = (
            f"{self.stays.path}/_origins/{compute_file_metadata_digest(self.events)}"
        )
        if self.events.inputFiles() and filesystem.exists(self.spark, marker_path):
            return
        label = f"log-{compute_content_digest(self.events.select(EVENT_COLUMNS))}"
        if not self.stays.has(label):
            if self.stays.n_changes:
                raise ValueError(f"{self.stays.path} was started from another log")
            stays = visitor_stays(self.events)
            self.stays.replace(
                label, stays.withColumn("exit_date", utc_date(col("exit_ts")))
            )
        filesystem.make_folder(self.spark, marker_path)

    def purge(self, seeds: DataFrame, cutoff_ts: int) -> list[str]:
        """Delete stays that ended before the cutoff, except case stays and exposed stays.

        Only date partitions before the cutoff are read, and only those with deletions are
        rewritten, in a single commit. Superseded files are deleted if this process wrote them.
        Superseded directories from earlier runs are returned instead: they are no longer visible
        to readers, but still contain personal data until they are deleted.
        """
        self.start()
        day_start_ts = unix_date("exit_date").cast("bigint") * DAY
        candidates = self.stays.read().filter(
            day_start_ts.isNull() | (day_start_ts < cutoff_ts)
        )
        with scratch_scope(self.spark):
            case_scan = CaseScan.of(self.events, seeds)
            flagged = with_case_flag(
                case_scan.coverage().last_covered(candidates), seeds, case_scan.hot
            )
            is_retained = (col("exit_ts") >= cutoff_ts) | col("is_case") | is_exposed()
            observation = Observation()
            affected_days = collect_set(when(~is_retained, self.stays.bucket)).alias(
                "days"
            )
            retained = materialize(
                flagged.observe(observation, affected_days).filter(is_retained),
                "kept-stays",
            )
            if days := observation.get.get("days"):
                self.stays.replace(f"purge-{self.stays.n_changes}", retained, days)
        return self.stays.drop_superseded()
