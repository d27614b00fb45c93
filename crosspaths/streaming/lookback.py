"""Look up the recent contacts of newly confirmed cases as case reports arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_seconds
from pyspark.sql.streaming import StreamingQuery

from crosspaths.functions.times import DAY
from crosspaths.operators.events import drop_null_ids
from crosspaths.operators.interval_index import IntervalIndex
from crosspaths.operators.joins import lookup
from crosspaths.operators.meetings import as_case_intervals, clip_stays, find_meetings
from crosspaths.operators.reports import confirmed_cases
from crosspaths.operators.skew import HotKeys, find_hot_keys_in_sample, sample_events
from crosspaths.operators.stays import counted_stays
from crosspaths.plans.case_registry import CaseRegistry
from crosspaths.sources import schemas
from crosspaths.sources.stored_table import StoredTable
from crosspaths.streaming.job import UpsertJob

DAYS_BEFORE_ONSET = 2

_LOG = "log"


class CaseLookback(UpsertJob):
    """Maintains ``(case_id, person_id, last_ts)`` for confirmed cases' contacts in a stored log.

    The lookback window runs from two days before onset to the report time. Each batch looks up
    only people whose record changed: their pairs are replaced, or deleted if they are no longer
    confirmed. Events are paired into stays once and stored twice, bucketed by person and by
    station, so a batch reads only the buckets of its cases and of the stations they visited.
    """

    def __init__(self, spark: SparkSession, path: str, events: DataFrame) -> None:
        super().__init__(spark, path)
        self.events = events
        self._hot = HotKeys()
        ddl = f"{schemas.STAYS}, copies bigint"
        self._by_person = StoredTable(
            spark, f"{path}/by_person", ddl, bucket_by=["person_id"]
        )
        self._by_station = StoredTable(
            spark, f"{path}/by_station", ddl, bucket_by=["station_id"]
        )
        self._sample = StoredTable(
            spark, f"{path}/sample", "station_id string, person_id string, ts bigint"
        )
        self.registry = CaseRegistry(spark, f"{path}/registry")
        self.pairs = StoredTable(
            spark,
            f"{path}/pairs",
            "case_id string, person_id string, last_ts bigint",
            key=["case_id"],
            bucket_by=["case_id"],
        )

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        self._sample.replace(_LOG, sample_events(self.events))
        self._hot = find_hot_keys_in_sample(self._sample.read())
        self._by_station.fill(
            _LOG, counted_stays(drop_null_ids(self.events), self._hot)
        )
        self._by_person.replace(_LOG, self._by_station.read())
        return super().start(stream, interval)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream

    def apply(self, label: str, batch: DataFrame) -> None:
        self.registry.apply(label, batch)
        changed_records = self.registry.records.changes(label)
        if self.pairs.has(label) or changed_records.isEmpty():
            return
        periods = confirmed_cases(changed_records).select(
            "person_id",
            (col("onset_ts") - DAYS_BEFORE_ONSET * DAY).alias("since_ts"),
            unix_seconds("reported_at").alias("until_ts"),
        )
        case_stays = lookup(
            self._by_person.near(periods), periods, "person_id", hot=self._hot
        )
        clipped_stays = clip_stays(case_stays, col("since_ts"), col("until_ts"))
        index = IntervalIndex(as_case_intervals(clipped_stays), self._hot)
        contacts = (
            find_meetings(index, index.locate(self._by_station.near(index.stations)))
            .groupBy("case_id", "person_id")
            .agg(F.max("parted_ts").alias("last_ts"))
        )
        tombstones = changed_records.select(col("person_id").alias("case_id"))
        updates = contacts.unionByName(tombstones, allowMissingColumns=True)
        self.pairs.upsert(label, updates, remove=col("person_id").isNull())

    def result(self) -> DataFrame:
        return self.pairs.read()
