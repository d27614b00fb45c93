"""Streaming job that incrementally updates the list of people co-located with known cases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from crosspaths.operators.events import (
    TIMELINE_KEYS,
    exposed_stations,
    seed_events,
    with_exposed_flag,
)
from crosspaths.operators.joins import anti_join
from crosspaths.sources.stored_table import StoredTable
from crosspaths.streaming.job import UpsertJob


class LiveColocation(UpsertJob):
    """Maintains ``(person_id, n_stations)`` for everyone seen at a station visited by a case.

    Stateful deduplication emits one visit per person and station, which also drops duplicate
    messages. Visits to exposed stations are counted immediately. Other visits are buffered in the
    ``waiting`` table, which is read only for newly exposed stations.
    """

    def __init__(self, spark: SparkSession, path: str, seeds: DataFrame) -> None:
        super().__init__(spark, path)
        self.seeds = seeds
        bucket_options = {"bucket_by": ["station_id"]}
        self.waiting = StoredTable(
            spark,
            f"{path}/waiting",
            "station_id string, person_id string",
            **bucket_options,
        )
        self.exposed = StoredTable(
            spark, f"{path}/exposed", "station_id string", **bucket_options
        )
        self.people = StoredTable(
            spark,
            f"{path}/people",
            "person_id string, n_stations bigint",
            key=["person_id"],
            totals={"n_stations": F.sum},
            bucket_by=["person_id"],
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select(*TIMELINE_KEYS).dropDuplicates()

    def apply(self, label: str, batch: DataFrame) -> None:
        buckets = self.exposed.buckets_of(batch)
        case_stations = exposed_stations(seed_events(batch, self.seeds))
        self.exposed.append(
            label, anti_join(case_stations, self.exposed.read(buckets), "station_id")
        )

        visits = with_exposed_flag(batch, self.exposed.read(buckets))
        self.waiting.append(label, visits.filter(~col("exposed")))
        backfill_visits = self.waiting.lookup(self.exposed.changes(label), "station_id")
        exposed_visits = (
            visits.filter("exposed").select(*TIMELINE_KEYS).union(backfill_visits)
        )
        self.people.append(label, exposed_visits.withColumn("n_stations", lit(1)))

    def result(self) -> DataFrame:
        return self.people.read()
