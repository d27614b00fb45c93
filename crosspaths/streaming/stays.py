"""Incrementally pair events into stays, including open stays, and correct them for late data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, zeroifnull

from crosspaths.functions.times import int_div
from crosspaths.operators.events import (
    TIMELINE_KEYS,
    normalize_events,
    drop_null_timestamps,
)
from crosspaths.operators.joins import anti_join, lookup
from crosspaths.operators.skew import find_hot_keys
from crosspaths.operators.stays import STAY_COLUMNS, visitor_stays
from crosspaths.plans.timeline_heads import (
    events_to_heads,
    merge_timeline_heads,
    has_late_event,
    open_entries,
    open_heads_table,
)
from crosspaths.sources import schemas
from crosspaths.sources.scratch import materialize
from crosspaths.sources.stored_table import StoredTable
from crosspaths.streaming.job import UpsertJob, deduplicate_messages


class LiveStays(UpsertJob):
    """Maintains the latest version of every stay; an open stay has a null ``exit_ts``.

    Timelines whose new events arrive in order are extended from their head without reading stored
    stays. Only timelines with a late event are recomputed, and only their new or changed stays
    are written.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        self.stays = StoredTable(
            spark,
            f"{path}/stays",
            schemas.STAYS,
            key=[*TIMELINE_KEYS, "stay_no"],
            bucket_by=["station_id"],
        )
        self.heads = open_heads_table(spark, f"{path}/heads")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return drop_null_timestamps(
            normalize_events(deduplicate_messages(stream))
        ).select(*TIMELINE_KEYS, "ts")

    def apply(self, label: str, batch: DataFrame) -> None:
        if not self.stays.has(label):
            self.stays.upsert(label, self._changed_stays(batch))
        # Update the heads last so that a replayed batch sees the same state as its first attempt.
        self.heads.append(label, events_to_heads(batch))

    def result(self) -> DataFrame:
        return self.stays.read()

    def _changed_stays(self, batch: DataFrame) -> DataFrame:
        timelines = materialize(
            merge_timeline_heads(self.heads.lookup(batch), batch), "timelines"
        )
        in_order = timelines.filter(~has_late_event())
        late = timelines.filter(has_late_event())
        old_stays = materialize(
            self.stays.lookup(late, *TIMELINE_KEYS), "reopened-stays"
        )
        old_events = old_stays.select(
            *TIMELINE_KEYS, explode(array("enter_ts", "exit_ts"))
        )
        events = batch.union(open_entries(in_order)).union(old_events)

        hot_keys = find_hot_keys(events)
        offsets = in_order.select(
            *TIMELINE_KEYS, int_div(col("n_times"), 2).alias("n_finished")
        )
        stays = lookup(
            visitor_stays(events, hot_keys, keep_open=True),
            offsets,
            TIMELINE_KEYS,
            "left",
            hot_keys,
        )
        renumbered = stays.withColumn(
            "stay_no", col("stay_no") + zeroifnull("n_finished")
        )
        return anti_join(renumbered, old_stays, *STAY_COLUMNS)
