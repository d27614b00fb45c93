"""Distributed prefix sums over a global ordering, without a single-task sort per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, spark_partition_id, struct

from crosspaths.operators.joins import join_on
from crosspaths.sources.scratch import materialize


def with_offsets(
    df: DataFrame,
    order_by: Sequence[Column | str],
    keys: Sequence[str] = (),
    **sizes: Column,
) -> DataFrame:
    """Add a column for each of ``sizes`` with its sum over preceding rows with the same ``keys``.

    Rows are range-partitioned and summed in parallel, so a skewed key is spread across many tasks.
    Only the totals are exchanged between ranges. ``df`` is read twice, first to sample the range
    boundaries. The order of rows that tie on ``order_by`` is nondeterministic.
    """
    partitioned_df = df.repartitionByRange(*keys, *order_by)
    ranged_df = materialize(
        partitioned_df.withColumn("_range", spark_partition_id()), "ranges"
    )
    range_keys = [*keys, "_range"]
    across_ranges = Window.partitionBy(*keys).orderBy("_range")
    within_range = Window.partitionBy(*range_keys).orderBy(*order_by)

    range_offsets = struct(
        *(_exclusive_prefix_sum(col(name), across_ranges).alias(name) for name in sizes)
    )
    range_offsets_df = (
        ranged_df.groupBy(*range_keys)
        .agg(*(F.sum(size).alias(name) for name, size in sizes.items()))
        .select(*range_keys, range_offsets.alias("_carried"))
    )
    local_offsets_df = ranged_df.withColumns(
        {
            name: _exclusive_prefix_sum(size, within_range)
            for name, size in sizes.items()
        }
    )
    return (
        join_on(local_offsets_df, range_offsets_df, range_keys)
        .withColumns({name: col(name) + col("_carried")[name] for name in sizes})
        .drop("_range", "_carried")
    )


def _exclusive_prefix_sum(size: Column, window: WindowSpec) -> Column:
    preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
    return coalesce(F.sum(size).over(preceding_rows), lit(0))
