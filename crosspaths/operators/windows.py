"""Exposure windows: the time intervals during which cases were at a station.

Events of all cases at a station are pooled, and the i-th earliest entry is paired with the i-th
earliest exit. On complete data, this covers exactly the times when at least one case is present.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    assert_true,
    bool_or,
    col,
    collect_list,
    count_if,
    format_string,
    greatest,
    inline,
    least,
    lit,
    sort_array,
    struct,
    when,
)

from crosspaths.functions.parsing import ENTRY, EXIT
from crosspaths.operators.events import filter_entries_and_exits, split_enter_exit
from crosspaths.operators.scan import NextNonNull, RunningSum, Total, ordered_scan
from crosspaths.operators.skew import HotKeys, find_hot_keys
from crosspaths.operators.stays import explode_copies

MISSING_EXIT_CHOICES = ("open", "drop", "error")


@dataclass(frozen=True)
class TracingRules:
    """Options for handling unpaired events during tracing.

    ``missing_exits`` controls how a case's entry without an exit is handled: ``open`` leaves the
    window unbounded, since the case may still be there, ``drop`` discards it, and ``error`` fails.

    ``tolerant`` is intended for logs that start or end mid-stay. It treats the earliest case exits
    as surplus instead of the latest, and counts anyone with an odd number of events at an exposed
    station as a contact.
    """

    tolerant: bool = False
    missing_exits: str = "open"

    def __post_init__(self) -> None:
        if self.missing_exits not in MISSING_EXIT_CHOICES:
            raise ValueError(
                f"missing_exits must be one of {MISSING_EXIT_CHOICES}, not {self.missing_exits!r}"
            )


DEFAULT_RULES = TracingRules()
TOLERANT_RULES = TracingRules(tolerant=True)


def require_exits(df: DataFrame, is_missing: Column) -> DataFrame:
    """Add a lazy assertion that fails with the station id if a case's exit is missing."""
    message = format_string("a case entered station %s and never left", "station_id")
    return df.filter(assert_true(~is_missing, message).isNull())


def case_instants(case_events: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Aggregate case entries and exits to one row per station and timestamp (``from_ts``).

    ``enters`` and ``exits`` are the counts at that timestamp, ``entered`` and ``exited`` are
    running totals, and ``n_entries`` and ``n_exits`` are station totals. ``next_instant`` is null
    on a station's last row.
    """
    event_counts = (
        filter_entries_and_exits(case_events)
        .groupBy("station_id", col("ts").alias("from_ts"))
        .agg(
            count_if(col("kind") == ENTRY).alias("enters"),
            count_if(col("kind") == EXIT).alias("exits"),
            # Aggregate the flag so the hot-key filter reuses this shuffle instead of rescanning.
            bool_or(hot_keys.stations.rows if hot_keys.stations else lit(False)).alias(
                "is_hot"
            ),
        )
    )
    return ordered_scan(
        event_counts,
        ["station_id"],
        ["from_ts"],
        hot_keys.stations and replace(hot_keys.stations, rows=col("is_hot")),
        entered=RunningSum("enters"),
        exited=RunningSum("exits"),
        n_entries=Total("enters"),
        n_exits=Total("exits"),
        next_instant=NextNonNull("from_ts"),
    )


def surplus_exits() -> Column:
    """Return the station's number of exits in excess of entries, for a ``case_instants`` row."""
    return greatest(col("n_exits") - col("n_entries"), lit(0))


def exposure_windows(
    case_events: DataFrame, missing_exits: str = "open", hot_keys: HotKeys | None = None
) -> DataFrame:
    """Return exposure windows as ``(station_id, window_no, start_ts, end_ts, trimmed_end_ts)``.

    ``end_ts`` uses the default rules and ``trimmed_end_ts`` the tolerant rules. Either is null for
    an open window, and may precede ``start_ts`` when entries are missing.
    """
    rules = TracingRules(missing_exits=missing_exits)
    hot_keys = hot_keys or find_hot_keys(case_events)
    # Per bound: (number of windows with that bound at this timestamp, last such window number).
    bound_counts = {
        "start_ts": (col("enters"), col("entered")),
        "end_ts": (col("exits"), col("exited")),
        "trimmed_end_ts": (col("exits"), col("exited") - surplus_exits()),
    }
    bound_structs = [
        struct(
            lit(bound).alias("bound"),
            n.alias("copies"),
            (last - n + 1).alias("window_no"),
        )
        for bound, (n, last) in bound_counts.items()
    ]
    bounds_df = (
        case_instants(case_events, hot_keys)
        .select("station_id", "from_ts", "n_entries", inline(array(*bound_structs)))
        .filter(col("copies") > 0)
    )
    agg_exprs = [
        F.max(when(col("bound") == bound, col("from_ts"))).alias(bound)
        for bound in bound_counts
    ]
    windows = (
        explode_copies(bounds_df, "window_no", spread=hot_keys.stations is not None)
        .filter(col("window_no").between(1, col("n_entries")))
        .groupBy("station_id", "window_no")
        .agg(*agg_exprs)
    )
    if rules.missing_exits == "drop":
        return windows.filter(col("end_ts").isNotNull())
    if rules.missing_exits == "error":
        return require_exits(windows, col("end_ts").isNull())
    return windows


def station_seed_times(case_events: DataFrame) -> DataFrame:
    """Collect each exposed station's entry times (``starts``) and exit times (``ends``).

    Both arrays are sorted ascending and keep duplicates. For inspection only; not used in tracing.
    """
    return (
        split_enter_exit(case_events)
        .groupBy("station_id")
        .agg(
            sort_array(collect_list("enter_ts")).alias("starts"),
            sort_array(collect_list("exit_ts")).alias("ends"),
        )
    )


def trim_surplus_exits(case_events: DataFrame) -> DataFrame:
    """Count the case exits kept and dropped by the tolerant rules, per station and timestamp.

    Returns ``(station_id, exit_ts, n_kept, n_dropped)``. A station's earliest exits are dropped
    until its exits no longer outnumber its entries.
    """
    n_kept = greatest(least("exits", col("exited") - surplus_exits()), lit(0))
    return (
        case_instants(case_events, find_hot_keys(case_events))
        .filter(col("exits") > 0)
        .select("station_id", "from_ts", n_kept, col("exits") - n_kept)
        .toDF("station_id", "exit_ts", "n_kept", "n_dropped")
    )


def unbalanced_stations(case_events: DataFrame) -> DataFrame:
    """Return stations whose windows are unreliable because ``n_starts`` differs from ``n_ends``."""
    return (
        filter_entries_and_exits(case_events)
        .groupBy("station_id")
        .agg(
            count_if(col("kind") == ENTRY).alias("n_starts"),
            count_if(col("kind") == EXIT).alias("n_ends"),
        )
        .filter(col("n_starts") != col("n_ends"))
    )
