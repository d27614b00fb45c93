"""Each station's exposure over time, represented as a step function for stay lookups.

Testing every stay against every window is quadratic at a busy station. Instead the windows are
reduced to steps: from ``from_ts`` to ``to_ts`` exactly ``depth`` windows are open, and ``from_ts``
itself is always covered. Every exposure query on a stay is answered from the step containing its
entry or exit, found by a single-pass as-of join of stays to steps. Timestamps are only compared,
so their unit does not matter.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    stack,
    try_add,
    when,
)

from crosspaths.functions.parsing import ENTRY, EXIT
from crosspaths.functions.times import MIN_TS, MAX_TS
from crosspaths.operators.scan import (
    NextNonNull,
    RunningSum,
    ordered_scan,
    materialize_if_skewed,
    join_step_as_of,
)
from crosspaths.operators.skew import HotKeys
from crosspaths.operators.windows import (
    DEFAULT_RULES,
    TracingRules,
    case_instants,
    require_exits,
    surplus_exits,
)
from crosspaths.sources.scratch import materialize

_STEP_COLUMNS = ["from_ts", "to_ts", "depth"]
_LENGTH_COLUMNS = ["covered_before", "weighted_before"]

# At a station with a faulty clock, cumulative durations overflow 64 bits long before one stay does.
_WIDE_DECIMAL = "decimal(38,0)"


@dataclass(frozen=True)
class Coverage:
    """The exposure periods of every station that has any."""

    steps: DataFrame
    hot: HotKeys

    @classmethod
    def of_events(
        cls,
        case_events: DataFrame,
        hot: HotKeys,
        rules: TracingRules = DEFAULT_RULES,
        *,
        with_lengths: bool = False,
    ) -> Coverage:
        """Build coverage from pooled case windows; ``exposure_lengths`` requires ``with_lengths``.

        Every lookup reads ``case_events``, so materialize it first if there will be several.
        """
        steps = coverage_steps(case_events, hot, rules)
        if with_lengths:
            steps = materialize(_with_running_lengths(steps, hot), "coverage")
        return cls(_with_leading_steps(steps), hot)

    @classmethod
    def of_stays(cls, stays: DataFrame, hot: HotKeys) -> Coverage:
        """Build coverage from the union of closed intervals ``[enter_ts, exit_ts]`` per station."""
        return cls.of_events(boundary_events(stays), hot)

    def last_covered(self, stays: DataFrame) -> DataFrame:
        """Add ``last_ts``: the latest covered timestamp up to the stay's last event, or null."""
        end_ts = coalesce("exit_ts", "enter_ts")
        last_ts = when(col("depth") > 0, end_ts).otherwise(col("from_ts"))
        return self._step_at(stays, end_ts).select(
            *stays.columns, last_ts.alias("last_ts")
        )

    def last_exposure(self, stays: DataFrame) -> DataFrame:
        """Return the exposed stays, with their latest covered timestamp as ``last_ts``."""
        return self.last_covered(stays).filter(is_exposed())

    def first_exposure(self, stays: DataFrame) -> DataFrame:
        """Return the exposed closed stays, with their earliest covered timestamp as ``first_ts``."""
        return self._exposed_with_entry_step(stays).select(*stays.columns, "first_ts")

    def exposure_lengths(self, stays: DataFrame) -> DataFrame:
        """Return the rows of ``first_exposure`` with two duration columns.

        ``exposure_seconds`` is the part of the stay that any window covers, and ``case_seconds``
        counts each second once for every window that is open.
        """
        duration_cols = ("exposure_seconds", "case_seconds")
        at_entry = (
            self._exposed_with_entry_step(stays, *_LENGTH_COLUMNS)
            .withColumns(dict(zip(duration_cols, _lengths_until(col("enter_ts")))))
            .select(*stays.columns, "first_ts", *duration_cols)
        )
        durations = {
            name: least(total_at_exit - col(name), lit(MAX_TS)).cast("bigint")
            for name, total_at_exit in zip(
                duration_cols, _lengths_until(col("exit_ts"))
            )
        }
        at_exit = self._step_at(at_entry, col("exit_ts"), *_LENGTH_COLUMNS)
        return at_exit.withColumns(durations).select(at_entry.columns)

    def _step_at(self, stays: DataFrame, ts: Column, *extra_cols: str) -> DataFrame:
        step_cols = {name: name for name in (*_STEP_COLUMNS, *extra_cols)}
        return join_step_as_of(stays, ts, self.steps, self.hot.stations, **step_cols)

    def _exposed_with_entry_step(self, stays: DataFrame, *extra_cols: str) -> DataFrame:
        enter_ts = col("enter_ts")
        is_entry_covered = (col("depth") > 0) | (enter_ts == col("from_ts"))
        next_step_ts = try_add("to_ts", lit(1))
        return (
            self._step_at(stays, enter_ts, *extra_cols)
            .withColumn(
                "first_ts", when(is_entry_covered, enter_ts).otherwise(next_step_ts)
            )
            .filter(col("first_ts") <= col("exit_ts"))
        )


def is_exposed() -> Column:
    """Return whether a stay from ``Coverage.last_covered`` contains a covered timestamp."""
    return col("last_ts").isNotNull() & (col("last_ts") >= col("enter_ts"))


def boundary_events(stays: DataFrame) -> DataFrame:
    """Unpivot each stay into an entry and an exit event, as ``(station_id, ts, kind)``."""
    endpoints = stack(lit(2), "enter_ts", lit(ENTRY), "exit_ts", lit(EXIT))
    return stays.select("station_id", endpoints.alias("ts", "kind"))


def coverage_steps(
    case_events: DataFrame, hot: HotKeys, rules: TracingRules = DEFAULT_RULES
) -> DataFrame:
    """Derive the coverage steps from running counts, without pairing entries with exits.

    The i-th window lies between the i-th entry and the i-th exit, in either order. So it is open
    while exactly one of the two has happened, and the depth is the difference of the two counts.
    """
    running_counts = case_instants(case_events, hot)
    n_entries = col("n_entries")
    n_exits = col("n_exits")
    if rules.missing_exits == "error":
        running_counts = require_exits(running_counts, n_exits < n_entries)
    n_windows = (
        least(n_entries, n_exits) if rules.missing_exits == "drop" else n_entries
    )
    n_trimmed = surplus_exits() if rules.tolerant else lit(0)

    def count_window_boundaries(
        running_entries: Column, running_exits: Column
    ) -> tuple[Column, Column]:
        valid_exits = greatest(running_exits - n_trimmed, lit(0))
        return least(running_entries, n_windows), least(valid_exits, n_windows)

    starts, ends = count_window_boundaries(col("entered"), col("exited"))
    starts_before, ends_before = count_window_boundaries(
        col("entered") - col("enters"), col("exited") - col("exits")
    )
    is_window_boundary = starts + ends > starts_before + ends_before
    next_ts = when(starts + ends < 2 * n_windows, col("next_instant"))
    return running_counts.filter(is_window_boundary | (starts != ends)).select(
        "station_id",
        "from_ts",
        coalesce(next_ts - 1, lit(MAX_TS)).alias("to_ts"),
        next_ts.alias("next_ts"),
        F.abs(starts - ends).alias("depth"),
        F.abs(starts_before - ends_before).alias("depth_before"),
        (starts_before + ends_before == 0).alias("is_first"),
    )


def covered_spans(
    case_events: DataFrame, hot: HotKeys, rules: TracingRules = DEFAULT_RULES
) -> DataFrame:
    """Merge the windows into disjoint closed intervals ``(station_id, from_ts, to_ts)``."""
    is_span_start = col("depth_before") == 0
    is_span_end = col("depth") == 0
    steps = coverage_steps(case_events, hot, rules).filter(is_span_start | is_span_end)
    boundaries = ordered_scan(
        materialize_if_skewed(steps, hot.stations),
        ["station_id"],
        ["from_ts"],
        hot.stations,
        next_edge=NextNonNull("from_ts"),
    )
    to_ts = when(is_span_end, col("from_ts")).otherwise(
        coalesce("next_edge", lit(MAX_TS))
    )
    return boundaries.filter(is_span_start).select(
        "station_id", "from_ts", to_ts.alias("to_ts")
    )


def _with_leading_steps(steps: DataFrame) -> DataFrame:
    """Prepend an uncovered step with a null start to each station's steps."""
    from_ts = col("from_ts")
    is_leading = col("leads_in")
    leading_flags = when(col("is_first") & (from_ts > MIN_TS), lit([True, False]))
    return steps.withColumn(
        "leads_in", explode(leading_flags.otherwise(lit([False])))
    ).withColumns(
        {
            "from_ts": when(~is_leading, from_ts),
            "to_ts": when(is_leading, from_ts - 1).otherwise(col("to_ts")),
            "depth": when(is_leading, 0).otherwise(col("depth")),
        }
    )


def _lengths_in_step(until_ts: Column) -> tuple[Column, Column]:
    elapsed = until_ts.cast(_WIDE_DECIMAL) - coalesce("from_ts", until_ts)
    return elapsed * least("depth", lit(1)), elapsed * col("depth")


def _lengths_until(ts: Column) -> tuple[Column, Column]:
    covered, weighted = _lengths_in_step(ts)
    return col("covered_before") + covered, col("weighted_before") + weighted


def _with_running_lengths(steps: DataFrame, hot: HotKeys) -> DataFrame:
    covered, weighted = _lengths_in_step(coalesce("next_ts", "from_ts"))
    steps = materialize_if_skewed(steps, hot.stations)
    running_totals = ordered_scan(
        steps.withColumns({"covered": covered, "weighted": weighted}),
        ["station_id"],
        ["from_ts"],
        hot.stations,
        covered_after=RunningSum("covered"),
        weighted_after=RunningSum("weighted"),
    )
    return running_totals.select(
        *steps.columns,
        (col("covered_after") - col("covered")).alias("covered_before"),
        (col("weighted_after") - col("weighted")).alias("weighted_before"),
    )
