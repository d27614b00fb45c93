"""Target word counts per source for a data mix, for any number of sources."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, coalesce, col, least, lit, when

from crosspaths.llm.offsets import with_offsets
from crosspaths.sources.scratch import materialize_with_metrics

# Decimal sums are deterministic regardless of task order.
_WEIGHT_DECIMAL_TYPE = "decimal(28, 12)"


def weights_by_name(weights: Mapping[str | None, float]) -> Column:
    """Look up the weight of each ``source`` in a small mapping, defaulting to 0."""
    cases = (
        when(col("source").eqNullSafe(name), value) for name, value in weights.items()
    )
    return coalesce(*cases, lit(0))


def compute_source_targets(
    sizes: DataFrame, weight: Column, volume: float, max_epochs: int
) -> DataFrame:
    """Allocate ``volume`` times the word count of ``sizes(source, size)`` across sources by weight.

    Returns ``source, source_no, source_size, target``. Sources are numbered from 0 in code point
    order, nulls last. ``weight`` is an expression over the first three columns; a null or zero weight
    gives a target of 0, and a negative weight raises an error. Each target is capped at ``max_epochs``
    times its source's size, and the excess is redistributed to the other sources by weight.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    numbered = with_offsets(totals, [asc_nulls_last("source")], source_no=lit(1))
    weighted, metrics = materialize_with_metrics(
        numbered.withColumn(
            "weight", coalesce(weight, lit(0)).cast(_WEIGHT_DECIMAL_TYPE)
        ),
        "sources",
        size=F.sum("source_size"),
        weight=F.sum("weight"),
        lightest=F.min("weight"),
    )
    if min(metrics["lightest"] or 0, volume, max_epochs) < 0:
        raise ValueError("weights, volume and epochs cannot be negative")

    capacity = col("source_size") * max_epochs
    words_per_weight = _compute_words_per_weight(
        weighted, capacity, volume * (metrics["size"] or 0), metrics["weight"] or 0
    )
    target = least(words_per_weight * col("weight").cast("double"), capacity)
    return weighted.select("source", "source_no", "source_size", target.alias("target"))


def _compute_words_per_weight(
    sources: DataFrame, capacity: Column, n_words: float, total_weight: float
) -> float:
    """Return the words allocated per unit of weight to sources below capacity (water-filling).

    Sort sources by capacity per unit of weight. At each one, assume all earlier sources are capped
    and divide the remaining words by the remaining weight. This ratio rises while sources actually
    reach capacity and falls afterwards, so its maximum is the result.
    """
    weight = col("weight")
    running_totals = with_offsets(
        sources.filter(weight > 0),
        [capacity / weight.cast("double"), "source_no"],
        given=capacity,
        weight_gone=weight,
    )
    remaining_weight = (lit(total_weight) - col("weight_gone")).cast("double")
    return (
        running_totals.agg(F.max((n_words - col("given")) / remaining_weight)).first()[
            0
        ]
        or 0.0
    )
