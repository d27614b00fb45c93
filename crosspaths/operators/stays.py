"""Build stays by pairing each person's events at each station."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    explode,
    inline,
    lead,
    least,
    lit,
    row_number,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from crosspaths.functions.parsing import ENTRY, EXIT
from crosspaths.functions.times import MINUTE, int_div, seconds_between
from crosspaths.operators.events import (
    EVENT_COLUMNS,
    TIMELINE_KEYS,
    filter_entries_and_exits,
    drop_null_ids,
    drop_null_timestamps,
)
from crosspaths.operators.joins import LANE, join_in_lanes, join_on, bloom_prefilter
from crosspaths.operators.scan import (
    NextNonNull,
    Lag,
    RunningSum,
    ordered_scan,
    sorted_groups,
)
from crosspaths.operators.skew import (
    HotKeys,
    SkewSplit,
    find_hot_keys,
    deduplicate_hot_keys,
)
from crosspaths.session import fits_broadcast, shuffle_partitions

STAY_COLUMNS = [*TIMELINE_KEYS, "stay_no", "enter_ts", "exit_ts"]

PAIRED = "paired"
NO_EXIT = "no_exit"
NO_ENTRY = "no_entry"

_COPIES_PER_CHUNK = 10_000


def visitor_stays(
    events: DataFrame, hot: HotKeys | None = None, *, keep_open: bool = False
) -> DataFrame:
    """Pair each timeline's sorted timestamps (1st-2nd, 3rd-4th, ...), ignoring event kind.

    Returns ``(station_id, person_id, stay_no, enter_ts, exit_ts)``. An unpaired final timestamp is
    dropped, or becomes a stay with a null exit if ``keep_open`` is set. A missing or duplicate
    event shifts all later pairs; ``repaired_stays`` pairs by kind instead.
    """
    hot = hot or find_hot_keys(events)
    stays = counted_stays(events, hot, keep_open=keep_open)
    if hot.timelines is None:
        return stays.drop("copies")
    single_stays = stays.filter(col("copies") == 1).drop("copies")
    duplicate_stays = stays.filter(col("copies") > 1)
    return single_stays.unionByName(
        explode_copies(duplicate_stays, "stay_no", spread=True)
    )


def counted_stays(
    events: DataFrame,
    hot: HotKeys,
    *,
    keep_open: bool = False,
    carry: Sequence[str] = (),
    shuffled_by: Sequence[str] = (),
) -> DataFrame:
    """Return a compact form of ``visitor_stays``, for steps that only aggregate stays.

    Each row represents ``copies`` identical stays, numbered from ``stay_no``. Only zero-length
    stays can be identical, and counting them prevents a heavily duplicated log row from fanning
    out downstream joins. ``carry`` lists passthrough columns, which must be constant within a
    timeline. ``shuffled_by`` lists the columns that non-hot timelines are already partitioned by.
    """
    event_times = drop_null_timestamps(events).select(
        *TIMELINE_KEYS, *carry, *shuffled_by, col("ts").alias("enter_ts")
    )
    if hot.timelines is None:
        stays = _pair_short_timelines(event_times, shuffled_by)
    else:
        stays = _pair_short_timelines(
            event_times.filter(~hot.timelines.rows), shuffled_by
        ).unionByName(
            _pair_long_timelines(
                event_times.filter(hot.timelines.rows).drop(*shuffled_by), hot.timelines
            ),
            allowMissingColumns=True,
        )
    if not keep_open:
        stays = stays.filter(col("exit_ts").isNotNull())
    return stays.select(*STAY_COLUMNS, "copies", *carry)


def get_stays_at_stations(
    events: DataFrame, stations: DataFrame, hot: HotKeys, *, keep_open: bool = False
) -> DataFrame:
    """Return counted stays at the given distinct ``stations``, with that table's other columns.

    A small station list is broadcast to filter the events first. For a large list, only a Bloom
    filter is broadcast, followed by a salted join that keeps timelines co-located so that pairing
    can reuse its partitioning. The events are shuffled once either way.
    """
    options = {"keep_open": keep_open, "carry": stations.drop("station_id").columns}
    if fits_broadcast(stations):
        return counted_stays(join_on(events, stations, ["station_id"]), hot, **options)
    salt_source = F.hash("person_id")
    if hot.timelines is not None:
        salt_source = when(hot.timelines.rows, spark_partition_id()).otherwise(
            salt_source
        )
    candidates = bloom_prefilter(events, stations, "station_id")
    n_salts = hot.n_parts("station_id")
    joined = join_in_lanes(
        candidates, stations, ["station_id"], "inner", n_salts, salt_source
    )
    return counted_stays(joined, hot, shuffled_by=[LANE], **options)


def _pair_short_timelines(
    event_times: DataFrame, shuffled_by: Sequence[str]
) -> DataFrame:
    grouped, window = sorted_groups(
        event_times, TIMELINE_KEYS, ["enter_ts"], shuffled_by
    )
    numbered = grouped.withColumns(
        {"place": row_number().over(window), "exit_ts": lead("enter_ts").over(window)}
    )
    return numbered.filter(col("place") % 2 == 1).select(
        *event_times.columns,
        int_div(col("place") + 1, 2).alias("stay_no"),
        "exit_ts",
        lit(1).cast("bigint").alias("copies"),
    )


def _pair_long_timelines(event_times: DataFrame, hot: SkewSplit) -> DataFrame:
    """Pair events using per-timestamp counts, so no single task sorts a whole timeline.

    Among events with the same timestamp, one may close the previous stay, one may open a stay that
    lasts until the next timestamp, and the rest pair into zero-length stays.
    """
    timestamp_counts = ordered_scan(
        event_times.groupBy(event_times.columns).agg(count("*").alias("n_here")),
        TIMELINE_KEYS,
        ["enter_ts"],
        hot,
        n_so_far=RunningSum("n_here"),
        next_ts=NextNonNull("enter_ts"),
    )
    n_before = col("n_so_far") - col("n_here")
    zero_length_stays = struct(
        (int_div(n_before + 1, 2) + 1).alias("stay_no"),
        col("enter_ts").alias("exit_ts"),
        int_div(col("n_here") - n_before % 2, 2).alias("copies"),
    )
    stay_until_next_ts = struct(
        int_div(col("n_so_far") + 1, 2).alias("stay_no"),
        col("next_ts").alias("exit_ts"),
        (col("n_so_far") % 2).alias("copies"),
    )
    stays = timestamp_counts.select(
        *event_times.columns, inline(array(zero_length_stays, stay_until_next_ts))
    )
    return stays.filter(col("copies") > 0)


def explode_copies(df: DataFrame, sequence_col: str, *, spread: bool) -> DataFrame:
    """Explode each row into ``copies`` rows, incrementing ``sequence_col`` for each copy.

    If ``spread`` is set, the copies are first split into chunks and repartitioned across all tasks.
    """
    first = col(sequence_col)
    last = col(sequence_col) + col("copies") - 1
    if spread:
        chunks = explode(sequence(first, last, lit(_COPIES_PER_CHUNK)))
        df = df.withColumn("_chunk", chunks).repartition(shuffle_partitions(df))
        first = col("_chunk")
        last = least(col("_chunk") + _COPIES_PER_CHUNK - 1, last)
    return df.withColumn(sequence_col, explode(sequence(first, last))).drop(
        "_chunk", "copies"
    )


def stay_length() -> Column:
    """Return the stay duration in seconds."""
    return seconds_between(col("enter_ts"), col("exit_ts"))


def with_neighbours(stays: DataFrame, hot: HotKeys) -> DataFrame:
    """Add ``previous_exit_ts`` and ``next_enter_ts`` from adjacent stays in the same timeline."""
    return ordered_scan(
        stays,
        TIMELINE_KEYS,
        ["enter_ts", "stay_no"],
        hot.timelines,
        previous_exit_ts=Lag("exit_ts"),
        next_enter_ts=NextNonNull("enter_ts"),
    )


def merged_stays(events: DataFrame, max_gap: int = 5 * MINUTE) -> DataFrame:
    """Sessionize stays into visits, merging those at most ``max_gap`` seconds apart.

    Returns ``(station_id, person_id, enter_ts, exit_ts, n_stays)``. Phones briefly disconnect from
    a station during handovers, which splits one real visit into several stays.
    """
    hot = find_hot_keys(events)
    stays = ordered_scan(
        counted_stays(drop_null_ids(events), hot),
        TIMELINE_KEYS,
        ["enter_ts", "stay_no"],
        hot.timelines,
        previous_exit_ts=Lag("exit_ts"),
    )
    gap = seconds_between(col("previous_exit_ts"), col("enter_ts"))
    starts_visit = col("previous_exit_ts").isNull() | (gap > max_gap)
    numbered = ordered_scan(
        stays.withColumn("starts_visit", starts_visit.cast("int")),
        TIMELINE_KEYS,
        ["enter_ts", "stay_no"],
        hot.timelines,
        visit_no=RunningSum("starts_visit"),
    )
    return (
        numbered.groupBy(*TIMELINE_KEYS, "visit_no")
        .agg(
            F.min("enter_ts").alias("enter_ts"),
            F.max("exit_ts").alias("exit_ts"),
            F.sum("copies").alias("n_stays"),
        )
        .drop("visit_no")
    )


def repaired_stays(events: DataFrame, hot: HotKeys | None = None) -> DataFrame:
    """Pair each entry with the exit directly after it, so a missing event affects only one stay.

    Returns ``(station_id, person_id, enter_ts, exit_ts, status)``. Duplicate events count once, and
    an unmatched event produces a row with the status ``no_exit`` or ``no_entry``.
    """
    hot = hot or find_hot_keys(events)
    valid_events = filter_entries_and_exits(drop_null_ids(events)).select(EVENT_COLUMNS)
    scanned = ordered_scan(
        deduplicate_hot_keys(valid_events, hot.timelines),
        TIMELINE_KEYS,
        ["ts", "kind"],
        hot.timelines,
        previous_ts=Lag("ts"),
        previous_kind=Lag("kind"),
        next_ts=NextNonNull("ts"),
        next_kind=NextNonNull("kind"),
    )
    # Duplicates are adjacent after sorting: keep the last copy of an entry, the first of an exit.
    is_entry = col("kind") == ENTRY
    is_paired = is_entry & col("next_kind").eqNullSafe(EXIT)
    is_unmatched_entry = is_entry & ~col("next_ts").eqNullSafe(col("ts"))
    is_unmatched_exit = (
        ~is_entry
        & ~col("previous_kind").eqNullSafe(ENTRY)
        & ~col("previous_ts").eqNullSafe(col("ts"))
    )
    status = (
        when(is_paired, PAIRED)
        .when(is_unmatched_entry, NO_EXIT)
        .when(is_unmatched_exit, NO_ENTRY)
    )
    return scanned.select(
        *TIMELINE_KEYS,
        when(is_entry, col("ts")).alias("enter_ts"),
        when(is_paired, col("next_ts")).when(~is_entry, col("ts")).alias("exit_ts"),
        status.alias("status"),
    ).filter(col("status").isNotNull())


def visitor_timelines(events: DataFrame) -> DataFrame:
    """Collect each timeline's non-null timestamps into an ascending ``times`` array.

    Intended for inspection; tracing itself never builds these arrays.
    """
    return events.groupBy(*TIMELINE_KEYS).agg(
        sort_array(collect_list("ts")).alias("times")
    )


def find_unpaired_timelines(events: DataFrame) -> DataFrame:
    """Return timelines with an odd number of non-null timestamps (``n_times``)."""
    counts = events.groupBy(*TIMELINE_KEYS).agg(count("ts").alias("n_times"))
    return counts.filter(col("n_times") % 2 == 1)
