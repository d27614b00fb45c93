"""Exact medians for groups that are too large to collect in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, median, percentile_approx, when

from crosspaths.operators.joins import lookup
from crosspaths.sources.scratch import materialize


def exact_medians(
    rows: DataFrame,
    keys: Sequence[str],
    value_col: str,
    *extra_aggs: Column,
    accuracy: int = 10_000,
) -> DataFrame:
    """Compute each key's ``median`` of ``value_col`` and any ``extra_aggs``, reading ``rows`` twice.

    A mergeable quantile sketch, with a relative rank error of at most ``1 / accuracy``, gives two
    bounds guaranteed to enclose the median. Clamping values to those bounds preserves the median,
    and only a fraction on the order of ``1 / accuracy`` stay distinct and have to be collected.
    """
    margin = 3 / accuracy
    bounds = percentile_approx(value_col, [0.5 - margin, 0.5 + margin], accuracy).alias(
        "_middle"
    )
    bounds_by_key = materialize(rows.groupBy(*keys).agg(bounds), "median-brackets")
    value = col(value_col)
    low = col("_middle")[0]
    high = col("_middle")[1]
    clamped = when(value < low, low).when(value > high, high).otherwise(value)
    grouped = lookup(rows, bounds_by_key, keys).groupBy(*keys)
    return grouped.agg(median(clamped).alias("median"), *extra_aggs)
