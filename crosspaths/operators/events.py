"""Event parsing and the filters that every trace starts from.

An event is a row ``(station_id, ts, kind, person_id)``. A seed, or case, is an infected person.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from crosspaths.functions.evaluation import prevent_filter_pushdown
from crosspaths.functions.parsing import (
    ENTRY,
    EXIT,
    is_known_kind,
    parse_kind,
    parse_time,
)
from crosspaths.operators.joins import skew_aware_semi_join, lookup, bloom_prefilter
from crosspaths.operators.sieve import fits_bloom_filter
from crosspaths.operators.skew import HotKeys
from crosspaths.session import fits_broadcast
from crosspaths.sources.scratch import materialize

EVENT_COLUMNS = ["station_id", "ts", "kind", "person_id"]

# A timeline is one person's events at one station.
TIMELINE_KEYS = ["station_id", "person_id"]


def normalize_events(raw_log: DataFrame) -> DataFrame:
    """Parse ``ts`` and ``kind`` as numbers; malformed values become null and no rows are dropped."""
    return raw_log.withColumns(
        {"ts": parse_time(col("ts")), "kind": parse_kind(col("kind"))}
    )


def split_enter_exit(events: DataFrame) -> DataFrame:
    """Add ``enter_ts`` and ``exit_ts``, holding the timestamps of entries and exits respectively."""
    return events.withColumns(
        {
            "enter_ts": when(col("kind") == ENTRY, col("ts")),
            "exit_ts": when(col("kind") == EXIT, col("ts")),
        }
    )


def drop_null_person_ids(rows: DataFrame) -> DataFrame:
    """Drop rows with a null ``person_id``; in a case list, these come from blank lines."""
    return rows.filter(col("person_id").isNotNull())


def drop_null_ids(events: DataFrame) -> DataFrame:
    """Drop rows with a null ``station_id`` or ``person_id``."""
    return events.filter(col("station_id").isNotNull() & col("person_id").isNotNull())


def drop_null_timestamps(events: DataFrame) -> DataFrame:
    """Drop rows with a null timestamp, regardless of their kind."""
    return events.withColumn("ts", prevent_filter_pushdown(col("ts"))).filter(
        col("ts").isNotNull()
    )


def filter_entries_and_exits(events: DataFrame) -> DataFrame:
    """Return the entry and exit events that have a timestamp."""
    return drop_null_timestamps(events).filter(is_known_kind(col("kind")))


def entries(events: DataFrame) -> DataFrame:
    """Return entry events as ``(station_id, person_id, ts)``, dropping rows where any is null."""
    return (
        drop_null_timestamps(drop_null_ids(events))
        .filter(col("kind") == ENTRY)
        .select(*TIMELINE_KEYS, "ts")
    )


def distinct_seeds(seeds: DataFrame) -> DataFrame:
    """Return the distinct non-null seed ids."""
    return drop_null_person_ids(seeds).select("person_id").distinct()


def prepare_case_list(seeds: DataFrame) -> DataFrame:
    """Prepare the case ids for a Bloom filter and a salted join.

    A list too large to broadcast is materialized without duplicates and nulls, which would
    otherwise be shuffled to a single task and replicated for every salt of a hot phone.
    """
    case_ids = seeds.select("person_id")
    return (
        case_ids
        if fits_broadcast(case_ids)
        else materialize(distinct_seeds(case_ids), "cases")
    )


def changed_seeds(old_seeds: DataFrame, new_seeds: DataFrame) -> DataFrame:
    """Return the symmetric difference of two seed lists."""
    id_counts = (
        distinct_seeds(old_seeds)
        .union(distinct_seeds(new_seeds))
        .groupBy("person_id")
        .count()
    )
    return id_counts.filter(col("count") == 1).select("person_id")


def seed_events(
    events: DataFrame, seeds: DataFrame, hot: HotKeys | None = None
) -> DataFrame:
    """Return the seeds' events. Few other rows are shuffled if the seeds fit in a Bloom filter."""
    candidates = drop_null_person_ids(events)
    case_ids = prepare_case_list(seeds)
    if not fits_broadcast(case_ids) and fits_bloom_filter(case_ids):
        candidates = bloom_prefilter(candidates, case_ids, "person_id")
        if hot is None:
            candidates = materialize(candidates, "probable-cases")
    return lookup(candidates, case_ids, "person_id", "left_semi", hot)


def of_non_cases(
    rows: DataFrame, seeds: DataFrame, hot: HotKeys | None = None
) -> DataFrame:
    """Return the rows whose ``person_id`` is non-null and not in ``seeds``."""
    return lookup(
        drop_null_person_ids(rows), distinct_seeds(seeds), "person_id", "left_anti", hot
    )


def with_case_flag(
    rows: DataFrame, seeds: DataFrame, hot: HotKeys | None = None
) -> DataFrame:
    """Add a non-null ``is_case`` column indicating whether the person is in ``seeds``."""
    return _with_flag(rows, distinct_seeds(seeds), "is_case", hot)


def with_exposed_flag(
    rows: DataFrame, stations: DataFrame, hot: HotKeys | None = None
) -> DataFrame:
    """Add a non-null ``exposed`` column flagging rows at ``stations``, which must be distinct."""
    return _with_flag(rows, stations.select("station_id"), "exposed", hot)


def _with_flag(
    rows: DataFrame, ids: DataFrame, flag_col: str, hot: HotKeys | None
) -> DataFrame:
    flagged = lookup(
        rows, ids.withColumn(flag_col, lit(True)), *ids.columns, "left", hot
    )
    return flagged.withColumn(flag_col, col(flag_col).isNotNull())


def exposed_stations(case_events: DataFrame) -> DataFrame:
    """Return the distinct stations with any case event, even a malformed one."""
    return case_events.select("station_id").distinct()


def exposed_station_events(
    events: DataFrame, stations: DataFrame, hot: HotKeys | None = None
) -> DataFrame:
    """Return all events at the given stations, preserving duplicates."""
    return skew_aware_semi_join(events, stations, ["station_id"], hot)


def distinct_people_at(
    events: DataFrame, stations: DataFrame, hot: HotKeys | None = None
) -> DataFrame:
    """Return the distinct ``person_id`` values with any event at the given stations.

    Log rows are never shuffled by station. If the stations cannot be broadcast, events are first
    deduplicated by station and person, a key that no hot station or phone can skew.
    """
    station_ids = stations.select("station_id")
    visits = events.select(TIMELINE_KEYS)
    if not fits_broadcast(station_ids):
        visits = bloom_prefilter(visits, station_ids, "station_id").distinct()
    return (
        lookup(visits, station_ids, "station_id", "left_semi", hot)
        .select("person_id")
        .distinct()
    )


def sorted_person_ids(rows: DataFrame) -> DataFrame:
    """Return distinct ids as strings in code-point order, null first: ``007``, ``10``, ``9``."""
    return rows.select("person_id").distinct().orderBy("person_id")
