"""Helpers to avoid re-evaluating expensive expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def prevent_filter_pushdown(value: Column) -> Column:
    """Wrap a ``withColumn`` expression so that downstream filters do not recompute it.

    Predicate pushdown inlines the expression into the filter. For a parsed field that means
    parsing twice, and parsing rows that a join is about to drop. Spark does not push down filters
    on generator output, but still pushes down filters and semi joins on the other columns.
    """
    return explode(array(value))
