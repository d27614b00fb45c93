"""Predicates on closed time intervals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, greatest, least, lit

from crosspaths.functions.times import MAX_TS


def intervals_overlap(
    start: Column, end: Column, entry_ts: Column, exit_ts: Column
) -> Column:
    """Return true if the stay ``[entry_ts, exit_ts]`` overlaps the window ``[start, end]``.

    Bounds are inclusive. A null ``end`` makes the window open-ended, and the window's bounds are
    swapped if ``end`` precedes ``start``.
    """
    end = coalesce(end, lit(MAX_TS))
    return (least(start, end) <= exit_ts) & (greatest(start, end) >= entry_ts)
