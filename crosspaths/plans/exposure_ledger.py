"""Maintain exposures incrementally as the log grows, without a full recompute."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_set,
    explode,
    least,
    lit,
    when,
)

from crosspaths.functions.parsing import ENTRY
from crosspaths.operators.case_scan import (
    FLAGGED_EVENTS_SCHEMA,
    CaseScan,
    select_flagged_events,
)
from crosspaths.operators.events import (
    EVENT_COLUMNS,
    TIMELINE_KEYS,
    changed_seeds,
    filter_entries_and_exits,
    seed_events,
    drop_null_timestamps,
)
from crosspaths.operators.joins import skew_aware_semi_join, semi_join, lookup
from crosspaths.operators.runs import RUNS_SCHEMA, as_runs, events_in
from crosspaths.operators.skew import HotKeys, get_sample_fraction
from crosspaths.operators.stays import counted_stays
from crosspaths.operators.windows import case_instants
from crosspaths.plans.timeline_heads import (
    events_to_heads,
    merge_timeline_heads,
    has_late_event,
    runs_to_heads,
    open_entries,
    open_heads_table,
)
from crosspaths.sources import schemas
from crosspaths.sources.scratch import (
    materialize,
    materialize_with_metrics,
    scratch_scope,
)
from crosspaths.sources.stored_table import RowPacking, StoredTable

RAISED = "raised"
REVISED = "revised"
WITHDRAWN = "withdrawn"
HISTORY = "history"


class ExposureLedger:
    """Tracks the first exposure per station and person across historical and appended events.

    ``exposures`` holds ``(station_id, person_id, first_ts)``. Its change log lists the exposures
    ``raised``, ``revised`` or ``withdrawn`` by each delivery: a late event can change how a
    visitor's events pair up or close a case's window. Resuming with a different history or case
    list raises an error.

    Tables share the same bucketing by station. From the affected buckets, a delivery reads the
    timeline heads, the exposures, and the case events plus a sample for hot-key detection. Other
    stored events are read only when a timeline changes retroactively. ``history`` is packed into
    runs, so only the required timelines are exploded; ``events`` holds everything appended since.
    """

    def __init__(self, spark: SparkSession, path: str, seeds: DataFrame) -> None:
        self.spark = spark
        self.seeds = seeds
        self.cases = StoredTable(spark, f"{path}/cases", schemas.ID_LIST)
        self.history = StoredTable(
            spark, f"{path}/history", RUNS_SCHEMA, bucket_by=["station_id"]
        )
        self.events = StoredTable(
            spark,
            f"{path}/events",
            schemas.EVENTS,
            bucket_by=["station_id"],
            n_buckets=self.history.n_buckets,
        )
        self.heads = open_heads_table(spark, f"{path}/heads", self.events.n_buckets)
        bucket_spec = {"bucket_by": ["station_id"], "n_buckets": self.events.n_buckets}
        self.marked = StoredTable(
            spark, f"{path}/marked_events", FLAGGED_EVENTS_SCHEMA, **bucket_spec
        )
        self.exposures = StoredTable(
            spark,
            f"{path}/exposures",
            "station_id string, person_id string, first_ts bigint, change string",
            key=TIMELINE_KEYS,
            **bucket_spec,
        )
        if (
            self.cases.n_changes
            and not changed_seeds(self.cases.read(), seeds).isEmpty()
        ):
            raise ValueError(f"{path} was started from another infected list")

    def start(self, history: DataFrame) -> None:
        """Store the history and compute the initial exposures from it."""
        self.cases.replace(HISTORY, self.seeds)
        runs = self._stored_history(drop_null_timestamps(history).select(EVENT_COLUMNS))
        if self.heads.has(HISTORY):
            return
        with scratch_scope(self.spark):
            self.marked.replace(HISTORY, _select_flagged_run_events(runs, self.seeds))
            case_scan = CaseScan(self.marked.read())
            stays = counted_stays(
                events_in(case_scan.events_nearby(runs)), case_scan.hot
            )
            exposures = case_scan.coverage().first_exposure(stays)
            self.exposures.upsert(
                HISTORY, _diff_exposures(self.exposures.read(), exposures)
            )
        self.heads.append(HISTORY, runs_to_heads(runs))

    def append(self, label: str, new_events: DataFrame) -> None:
        """Append typed events to an initialized ledger and record the exposure changes."""
        if self.heads.has(label):
            return
        self.events.append(label, drop_null_timestamps(new_events))
        appended_events = self.events.changes(label)
        if not self.exposures.has(label):
            with scratch_scope(self.spark):
                self.marked.append(
                    label, select_flagged_events(appended_events, self.seeds)
                )
                changes = self._changes_by(
                    label, appended_events.select(*TIMELINE_KEYS, "ts")
                )
                self.exposures.upsert(label, changes, remove=col("change") == WITHDRAWN)
        # Commit the heads last so a replayed delivery sees the same state as its first attempt.
        self.heads.append(label, events_to_heads(appended_events))

    def _stored_history(self, events: DataFrame) -> DataFrame:
        """Store the history, or verify that it matches the stored one, and return it as runs."""
        if self.events.has(HISTORY):
            # A store initialized without runs keeps its history unpacked in the events table.
            self.events.fill(HISTORY, events)
            return as_runs(self.events.read())
        self.history.fill(
            HISTORY, events, RowPacking(TIMELINE_KEYS, as_runs, events_in)
        )
        return self.history.read()

    def _changes_by(self, label: str, new_times: DataFrame) -> DataFrame:
        """Recompute affected timelines, incrementally or in full, and diff their exposures."""
        case_scan = CaseScan(self.marked.read(self.events.buckets_changed_by(label)))
        affected, metrics = materialize_with_metrics(
            self._unsettled_timelines(label, new_times, case_scan.hot),
            "unsettled-timelines",
            buckets=collect_set(when(col("past_changed"), self.events.bucket)),
        )
        to_extend = affected.filter("NOT past_changed")
        to_rebuild = affected.filter("past_changed")
        times = skew_aware_semi_join(new_times, to_extend, TIMELINE_KEYS, case_scan.hot)
        times = times.union(open_entries(to_extend))
        if metrics["buckets"]:
            appended = self.events.read(metrics["buckets"]).select(
                *TIMELINE_KEYS, array("ts")
            )
            runs = (
                self.history.read(metrics["buckets"])
                .select(*TIMELINE_KEYS, "times")
                .union(appended)
            )
            matched_runs = skew_aware_semi_join(
                runs, to_rebuild, TIMELINE_KEYS, case_scan.hot
            )
            times = times.union(matched_runs.select(*TIMELINE_KEYS, explode("times")))
        return _diff_exposures(
            affected,
            case_scan.coverage().first_exposure(counted_stays(times, case_scan.hot)),
        )

    def _unsettled_timelines(
        self, label: str, new_times: DataFrame, hot_keys: HotKeys
    ) -> DataFrame:
        """Return heads and exposures for timelines whose first exposure the delivery may change.

        Completed stays keep their exposure status unless ``past_changed`` is true: a new event in
        the timeline, or a change to the station's windows, precedes its last timestamp. Even then,
        an exposure earlier than all such changes remains valid.
        """
        buckets = self.events.buckets_changed_by(label)
        existing = self.marked.read(buckets, before=label)
        incoming = self.marked.changes(label)
        window_changes = _find_window_changes(
            CaseScan(existing).events, CaseScan(incoming).events, hot_keys
        )
        station_ids = new_times.select("station_id").distinct()
        stations = materialize(
            semi_join(window_changes, station_ids, "station_id"), "affected-stations"
        )

        exposures = self.exposures.read(buckets).drop("change")
        state = self.heads.increments(buckets).unionByName(
            exposures, allowMissingColumns=True
        )
        timelines = merge_timeline_heads(
            *(
                lookup(df, stations, "station_id", hot=hot_keys)
                for df in (state, new_times)
            )
        )
        first_ts = col("first_ts")
        changed_from = col("changed_from")
        past_changed = has_late_event() | coalesce(
            changed_from <= col("last_ts"), lit(False)
        )
        may_be_added = first_ts.isNull() & (past_changed | col("new_from").isNotNull())
        may_change = past_changed & (first_ts >= least("new_from", changed_from))
        return timelines.withColumn("past_changed", past_changed).filter(
            may_be_added | may_change
        )


def _select_flagged_run_events(runs: DataFrame, seeds: DataFrame) -> DataFrame:
    """Like ``select_flagged_events``, but for runs. A sampled case event produces two rows."""
    case_events = events_in(seed_events(runs, seeds)).withColumn("is_case", lit(True))
    sample = events_in(runs).sample(fraction=get_sample_fraction(runs), seed=0)
    flagged = case_events.union(sample.withColumn("is_case", lit(False)))
    return flagged.withColumn("is_sampled", ~col("is_case"))


def _find_window_changes(
    existing: DataFrame, incoming: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Return ``changed_from`` for each station with case entries or exits, or null if unchanged.

    ``incoming`` case events do not affect earlier coverage. The exception is an entry at a station
    with surplus exits: its window extends back to the first unmatched exit.
    """
    unmatched_exit_ts = when(col("exited") > col("n_entries"), col("from_ts")).alias(
        "spare_ts"
    )
    newly_matched_ts = when(bool_or(col("kind") == ENTRY), F.min("spare_ts"))
    return (
        case_instants(existing, hot_keys)
        .select("station_id", unmatched_exit_ts)
        .unionByName(filter_entries_and_exits(incoming), allowMissingColumns=True)
        .groupBy("station_id")
        .agg(least(F.min("ts"), newly_matched_ts).alias("changed_from"))
    )


def _diff_exposures(old_exposures: DataFrame, new_exposures: DataFrame) -> DataFrame:
    old, new = col("old_ts"), col("new_ts")
    change = when(old.isNull(), RAISED).when(new.isNull(), WITHDRAWN).otherwise(REVISED)
    return (
        old_exposures.select(*TIMELINE_KEYS, col("first_ts").alias("old_ts"))
        .unionByName(
            new_exposures.select(*TIMELINE_KEYS, "first_ts"), allowMissingColumns=True
        )
        .groupBy(*TIMELINE_KEYS)
        .agg(F.min("old_ts").alias("old_ts"), F.min("first_ts").alias("new_ts"))
        .filter(~old.eqNullSafe(new))
        .select(
            *TIMELINE_KEYS, coalesce(new, old).alias("first_ts"), change.alias("change")
        )
    )
