"""Meetings (overlapping stays) between an individual case and an individual person.

Unlike the windows in ``coverage``, which merge all cases, these operators use each case's own
stays. Stays are only paired if they are at the same station and overlap in time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from crosspaths.operators.case_scan import CaseScan
from crosspaths.operators.events import TIMELINE_KEYS, drop_null_ids
from crosspaths.operators.interval_index import IntervalIndex
from crosspaths.operators.joins import lookup
from crosspaths.operators.scan import NextNonNull, RunningMax, ordered_scan
from crosspaths.operators.skew import HotKeys
from crosspaths.operators.stays import counted_stays


def get_stays_for_people(
    events: DataFrame, people: DataFrame, hot: HotKeys
) -> DataFrame:
    """Return the counted stays of ``people``, including that table's other columns.

    ``people`` must have one row per person.
    """
    matched_events = lookup(drop_null_ids(events), people, "person_id", hot=hot)
    return counted_stays(matched_events, hot, carry=people.drop("person_id").columns)


def clip_stays(
    stays: DataFrame, start: Column | None = None, end: Column | None = None
) -> DataFrame:
    """Clip stays to the inclusive range from ``start`` to ``end``, dropping those outside it."""
    if start is not None:
        stays = stays.withColumn("enter_ts", greatest("enter_ts", start))
    if end is not None:
        stays = stays.withColumn("exit_ts", least("exit_ts", end))
    return stays.filter(col("enter_ts") <= col("exit_ts"))


def find_first_meetings(
    stays: DataFrame, other_stays: DataFrame, hot: HotKeys
) -> DataFrame:
    """Return ``(station_id, person_id, first_ts)`` for each stay that overlaps ``other_stays``.

    A single sweep ordered by entry time avoids a pairwise join, regardless of input size. A stay
    has an overlap if another is in progress when it starts, or the next one starts by its end.
    """
    arrivals = other_stays.select(
        "station_id",
        "enter_ts",
        col("enter_ts").alias("other_enter_ts"),
        col("exit_ts").alias("other_exit_ts"),
    )
    probe_stays = stays.select(*TIMELINE_KEYS, "enter_ts", "exit_ts")
    scanned = ordered_scan(
        probe_stays.unionByName(arrivals, allowMissingColumns=True),
        ["station_id"],
        ["enter_ts"],
        hot.stations,
        occupied_until=RunningMax("other_exit_ts"),
        next_arrival=NextNonNull("other_enter_ts"),
    )
    entry_overlap_ts = when(col("occupied_until") >= col("enter_ts"), col("enter_ts"))
    first_ts = coalesce(entry_overlap_ts, "next_arrival").alias("first_ts")
    return scanned.filter(first_ts <= col("exit_ts")).select(*TIMELINE_KEYS, first_ts)


def as_case_intervals(case_stays: DataFrame, *carry: str) -> DataFrame:
    """Aggregate identical stays into ``(station_id, case_id, from_ts, to_ts, case_copies)``."""
    return case_stays.groupBy(
        "station_id",
        col("person_id").alias("case_id"),
        col("enter_ts").alias("from_ts"),
        col("exit_ts").alias("to_ts"),
        *carry,
    ).agg(F.sum("copies").alias("case_copies"))


def find_meetings(case_index: IntervalIndex, located_stays: DataFrame) -> DataFrame:
    """Join stays to overlapping case intervals, excluding self-matches.

    Adds the bounds of each overlap as ``met_ts`` and ``parted_ts``.
    """
    return (
        case_index.overlapping(located_stays)
        .filter(col("case_id") != col("person_id"))
        .withColumns(
            {
                "met_ts": greatest("enter_ts", "from_ts"),
                "parted_ts": least("exit_ts", "to_ts"),
            }
        )
    )


def find_case_meetings(events: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return all meetings between people in the log and the cases in ``seeds``."""
    valid_events = drop_null_ids(events)
    cases = CaseScan.of(valid_events, seeds)
    index = IntervalIndex(
        as_case_intervals(counted_stays(cases.events, cases.hot)), cases.hot
    )
    return find_meetings(index, index.located_stays(valid_events))
