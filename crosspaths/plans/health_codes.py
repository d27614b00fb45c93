"""Assign each phone a red, yellow or green code and update it from health office case reports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, get, lit, when

from crosspaths.operators.case_scan import CaseScan
from crosspaths.operators.coverage import Coverage, is_exposed
from crosspaths.operators.events import (
    distinct_seeds,
    drop_null_person_ids,
    with_case_flag,
)
from crosspaths.operators.joins import anti_join, lookup
from crosspaths.operators.reports import CONFIRMED, WITHDRAWN, case_records
from crosspaths.operators.stays import get_stays_at_stations
from crosspaths.sources.digests import (
    compute_content_digest,
    compute_file_metadata_digest,
)
from crosspaths.sources.scratch import materialize, scratch_scope
from crosspaths.sources.stored_table import StoredTable

CODES = ["green", "yellow", "red"]

_GREEN, _YELLOW, _RED = range(len(CODES))
_INITIAL_LIST_LABEL = "infected-list"


def health_codes(events: DataFrame, **case_lists: DataFrame) -> DataFrame:
    """Return one row per phone in the log, with a health code column for each named case list.

    Cases and contacts are red, other co-located people yellow and the rest green. All lists share
    three scans of the log and a single pass that pairs events into stays.
    """
    all_seeds = reduce(
        DataFrame.union, (seeds.select("person_id") for seeds in case_lists.values())
    )
    case_scan = CaseScan.of(events, all_seeds)
    hot_keys = case_scan.hot
    case_events = case_scan.events
    for name, seeds in case_lists.items():
        case_events = with_case_flag(case_events, seeds, hot_keys).withColumnRenamed(
            "is_case", name
        )
    case_events = materialize(case_events, "case-events")

    def assign_risk_level(df: DataFrame, level: int) -> DataFrame:
        level_cols = (
            when(col(name), level).otherwise(_GREEN).alias(name) for name in case_lists
        )
        return df.select("person_id", *level_cols)

    exposure_flags = (bool_or(name).alias(name) for name in case_lists)
    stations = materialize(
        case_events.groupBy("station_id").agg(*exposure_flags), "exposed-stations"
    )
    stays = get_stays_at_stations(
        drop_null_person_ids(events), stations.select("station_id"), hot_keys
    )
    for name in case_lists:
        with_coverage = Coverage.of_events(
            case_events.filter(name), hot_keys
        ).last_covered(stays)
        stays = with_coverage.withColumn(name, is_exposed()).drop("last_ts")
    return (
        assign_risk_level(
            lookup(
                drop_null_person_ids(events), stations, "station_id", "left", hot_keys
            ),
            _YELLOW,
        )
        .union(assign_risk_level(stays, _RED))
        .union(assign_risk_level(case_events, _RED))
        .groupBy("person_id")
        .agg(*(get(lit(CODES), F.max(name)).alias(name) for name in case_lists))
    )


class HealthCodes:
    """Persisted health ``codes`` for the phones in a log.

    ``old_code`` is based on the infected list alone, while ``code`` also reflects case reports.
    """

    def __init__(self, spark: SparkSession, path: str, events: DataFrame) -> None:
        self.spark = spark
        self.events = events
        self.codes = StoredTable(
            spark,
            f"{path}/codes",
            "person_id string, old_code string, code string",
            key=["person_id"],
            bucket_by=["person_id"],
        )

    def update(self, seeds: DataFrame, reports: DataFrame) -> None:
        """Update the codes from the infected list and all case reports received so far.

        The first run initializes the table from the list. After that, only codes changed by
        reports, an updated list or new log events are upserted. No-op if the inputs are unchanged.
        """
        seed_ids = distinct_seeds(seeds)
        records = case_records(reports)
        confirmed = records.filter(col("status") == CONFIRMED).select("person_id")
        withdrawn = records.filter(col("status") == WITHDRAWN)
        with scratch_scope(self.spark):
            cases = materialize(
                anti_join(seed_ids, withdrawn, "person_id").union(confirmed).distinct(),
                "cases",
            )
            digests = [
                compute_content_digest(seed_ids),
                compute_content_digest(cases),
                compute_file_metadata_digest(self.events),
            ]
            if self.events.inputFiles() and self.codes.has(
                f"{self.codes.n_changes - 1} {digests}"
            ):
                return
            codes = materialize(
                health_codes(self.events, old_code=seed_ids, code=cases), "codes"
            )
            self.codes.replace(
                _INITIAL_LIST_LABEL, codes.withColumn("code", col("old_code"))
            )
            self.codes.upsert(
                f"{self.codes.n_changes} {digests}", codes.subtract(self.codes.read())
            )
