"""Skew-aware, time-ordered window functions that split hot keys across tasks.

A standard window sorts all rows for a key in one task. Here, each hot key is range-partitioned into
time slices that are sorted independently. One summary row per slice carries values across slice
boundaries.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    first,
    greatest,
    lag,
    last,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from crosspaths.operators.skew import SkewSplit
from crosspaths.sources.scratch import materialize

_KEY_HASH = "_key_hash"


@dataclass(frozen=True)
class WindowMeasure(ABC):
    """A window calculation on the ``source`` column over a key's ordered rows."""

    source: str

    @abstractmethod
    def over(self, window: WindowSpec) -> Column:
        """Compute each row's value within its own window."""

    @abstractmethod
    def summary(self, sort_key: Column) -> Column:
        """Aggregate a slice, ordered by ``sort_key``, into a single summary value."""

    def carried(self, slice_window: WindowSpec) -> Column:
        """Compute the carry-over from other slices, with ``source`` holding their summaries."""
        return self.over(slice_window)

    def combined(self, local: Column, carried: Column) -> Column:
        """Combine a row's slice-local value with the carry-over, if any."""
        return coalesce(local, carried)


class RunningSum(WindowMeasure):
    """Cumulative sum of a non-null column, including the current row."""

    def over(self, window: WindowSpec) -> Column:
        return F.sum(self.source).over(_cumulative_window(window, Window.currentRow))

    def summary(self, sort_key: Column) -> Column:
        return F.sum(self.source)

    def carried(self, slice_window: WindowSpec) -> Column:
        return F.sum(self.source).over(_cumulative_window(slice_window, -1))

    def combined(self, local: Column, carried: Column) -> Column:
        return local + coalesce(carried, lit(0))


class RunningMax(WindowMeasure):
    """Cumulative maximum, including the current row."""

    def over(self, window: WindowSpec) -> Column:
        return F.max(self.source).over(_cumulative_window(window, Window.currentRow))

    def summary(self, sort_key: Column) -> Column:
        return F.max(self.source)

    def carried(self, slice_window: WindowSpec) -> Column:
        return F.max(self.source).over(_cumulative_window(slice_window, -1))

    def combined(self, local: Column, carried: Column) -> Column:
        return greatest(local, carried)


class Total(WindowMeasure):
    """Sum over all rows for the key."""

    def over(self, window: WindowSpec) -> Column:
        return F.sum(self.source).over(
            _cumulative_window(window, Window.unboundedFollowing)
        )

    def summary(self, sort_key: Column) -> Column:
        return F.sum(self.source)

    def combined(self, local: Column, carried: Column) -> Column:
        return coalesce(carried, local)


class Lag(WindowMeasure):
    """Previous row's value of a non-null column."""

    def over(self, window: WindowSpec) -> Column:
        return lag(self.source).over(window)

    def summary(self, sort_key: Column) -> Column:
        return max_by(self.source, sort_key)


class NextNonNull(WindowMeasure):
    """First non-null value after the current row."""

    def over(self, window: WindowSpec) -> Column:
        return expr(f"lead(`{self.source}`) IGNORE NULLS").over(window)

    def summary(self, sort_key: Column) -> Column:
        return min_by(self.source, when(col(self.source).isNotNull(), sort_key))


def ordered_scan(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    hot: SkewSplit | None,
    **measures: WindowMeasure,
) -> DataFrame:
    """Add one window column per measure, partitioned by ``keys`` and sorted by ``order_by``.

    The first ``order_by`` column must be a non-null timestamp and is used to slice ``hot`` keys.
    The result matches a standard window, with or without slicing.
    """
    if hot is None:
        grouped, window = sorted_groups(rows, keys, order_by)
        values = {name: measure.over(window) for name, measure in measures.items()}
        return grouped.withColumns(values).drop(_KEY_HASH)

    tiebreak = F.hash(*rows.columns) if len(order_by) == 1 else None
    sliced = rows.withColumn("_slice", hot.slice_of(col(order_by[0]), tiebreak))
    carry_rows = _compute_slice_carries(
        sliced.filter(hot.rows), keys, order_by, measures
    )
    grouped, window = sorted_groups(
        sliced.unionByName(carry_rows, allowMissingColumns=True),
        [*keys, "_slice"],
        order_by,
    )
    # A carry row has a null timestamp, so it sorts first in its slice.
    carried = first("_carry").over(_cumulative_window(window, Window.currentRow))
    local_values = {name: measure.over(window) for name, measure in measures.items()}
    values = {
        name: measure.combined(col(name), col("_carried")[name])
        for name, measure in measures.items()
    }
    return (
        grouped.withColumns({**local_values, "_carried": carried})
        .filter(col("_carry").isNull())
        .withColumns(values)
        .drop("_slice", "_carry", "_carried", _KEY_HASH)
    )


def join_step_as_of(
    rows: DataFrame,
    as_of_ts: Column,
    steps: DataFrame,
    hot: SkewSplit | None,
    **wanted: str,
) -> DataFrame:
    """As-of join each row to the step in effect at its station at ``as_of_ts``.

    ``wanted`` maps output column names to columns in ``steps``. A station's steps are contiguous
    intervals from ``from_ts`` to ``to_ts``, and the last is open-ended. Only the first step may
    contain nulls, where a null start means no lower bound.

    Rows and steps are sorted together, so the work is linear and each input is read once. Steps of
    ``hot`` stations are replicated to each slice they overlap, adding about one row per slice.
    """
    keys = ["station_id"]
    probe_rows = rows.withColumns({"_at": as_of_ts, "_asks": lit(True)})
    if hot is not None:
        keys.append("_slice")
        probe_rows = probe_rows.withColumn(
            "_slice", hot.slice_of(col("_at"), spark_partition_id())
        )
        overlapping_slices = hot.slices_of(col("from_ts"), col("to_ts"))
        steps = steps.withColumn("_slice", explode(overlapping_slices))
    lookup_rows = steps.select(
        *keys,
        col("from_ts").alias("_at"),
        lit(False).alias("_asks"),
        *(col(source).alias(name) for name, source in wanted.items()),
    )
    grouped, window = sorted_groups(
        probe_rows.unionByName(lookup_rows, allowMissingColumns=True),
        keys,
        ["_at", "_asks"],
    )
    running_window = _cumulative_window(window, Window.currentRow)
    forward_filled = {
        name: last(name, ignorenulls=True).over(running_window) for name in wanted
    }
    return (
        grouped.withColumns(forward_filled)
        .filter("_asks")
        .select(*rows.columns, *wanted)
    )


def materialize_if_skewed(rows: DataFrame, hot: SkewSplit | None) -> DataFrame:
    """Materialize an expensive input if there are hot keys, as ``ordered_scan`` reads it twice."""
    return rows if hot is None else materialize(rows, "scan-input")


def sorted_groups(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    shuffled_by: Sequence[str] = (),
) -> tuple[DataFrame, WindowSpec]:
    """Co-locate rows by key and return them with the matching ordered window spec.

    Skips the shuffle if the rows are already partitioned by the ``shuffled_by`` columns, which must
    be constant within a key.

    The window's first partition column is a hash of the keys. Spark's sort compares an 8-byte
    prefix of the first column before fetching whole rows, and IDs often share that prefix.
    """
    grouped = rows if shuffled_by else rows.repartition(*keys)
    window = Window.partitionBy(_KEY_HASH, *keys, *shuffled_by).orderBy(*order_by)
    return grouped.withColumn(_KEY_HASH, xxhash64(*keys)), window


def _cumulative_window(window: WindowSpec, frame_end: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, frame_end)


def _compute_slice_carries(
    sliced: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    measures: dict[str, WindowMeasure],
) -> DataFrame:
    """Return one row per key and slice, with the carry-over from other slices in ``_carry``."""
    sort_key = struct(*order_by) if len(order_by) > 1 else col(order_by[0])
    summaries = sliced.groupBy(*keys, "_slice").agg(
        *(measure.summary(sort_key).alias(name) for name, measure in measures.items())
    )
    slice_window = Window.partitionBy(*keys).orderBy("_slice")
    carried = (
        replace(measure, source=name).carried(slice_window).alias(name)
        for name, measure in measures.items()
    )
    return summaries.select(*keys, "_slice", struct(*carried).alias("_carry"))
