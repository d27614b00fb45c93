"""Detect and split hot keys: stations and phones with too many rows for a single task."""

from __future__ import annotations

import math
import operator
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    concat_ws,
    count,
    desc,
    get,
    least,
    lit,
    pmod,
    sequence,
    when,
)

from crosspaths.session import shuffle_partitions

HOT_ROWS_SETTING = "spark.crosspaths.hotKeyRows"
DEFAULT_HOT_ROWS = 200_000

_ID_COLUMNS = ("station_id", "person_id")

_SAMPLED_ROWS_PER_HOT_KEY = 200
_SAMPLED_TIMES_PER_CUT = 4

# Target number of parts for the whole log, which sets the part size used to split hot keys.
_PARTS_PER_TASK, _MIN_PARTS = 4, 1_000

_IdsByParts = dict[int, list[str | None]]


@dataclass(frozen=True)
class SkewSplit:
    """Partitioning strategy for hot keys, whose rows match the non-null predicate ``rows``.

    Joins salt each key into ``n_parts`` buckets (1 for non-hot keys). Sorts range-partition rows
    into slices at the ascending timestamps in ``cuts``. These boundaries are quantiles of the hot
    rows' timestamps, so they work with any time unit and are closer together during bursts.
    """

    rows: Column
    n_parts: Column
    cuts: Sequence[int]

    def slice_of(self, ts: Column, tiebreak: Column | None = None) -> Column:
        """Return the row's slice index, which is non-decreasing in ``ts``.

        A frequent timestamp appears as several equal boundaries. If given, ``tiebreak`` is hashed
        to distribute its rows across the slices at those boundaries.
        """

        def distribute_ties(first_slice: Column) -> Column:
            n_tied = self._count_cuts(lambda boundary: boundary <= ts) - first_slice
            is_boundary = get(self._cut_array(), first_slice) == ts
            return first_slice + when(
                is_boundary, pmod(F.hash(tiebreak), n_tied + 1)
            ).otherwise(0)

        slice_index = self._count_cuts(
            lambda boundary: boundary < ts,
            None if tiebreak is None else distribute_ties,
        )
        return when(self.rows, slice_index).otherwise(0)

    def slices_of(self, start: Column, end: Column) -> Column:
        """Return all slice indices overlapping ``start`` to ``end``; a null start is unbounded."""
        first_slice = self._count_cuts(lambda boundary: boundary < start)
        last_slice = self._count_cuts(lambda boundary: boundary <= end)
        return when(self.rows, sequence(first_slice, last_slice)).otherwise(lit([0]))

    def _cut_array(self) -> Column:
        return F.split(lit(",".join(map(str, self.cuts))), ",").try_cast(
            "array<bigint>"
        )

    def _count_cuts(
        self,
        predicate: Callable[[Column], Column],
        finish: Callable[[Column], Column] | None = None,
    ) -> Column:
        """Count the leading boundaries that satisfy ``predicate``, using binary search."""

        def search_step(acc: Column, stride: Column) -> Column:
            boundary = get(self._cut_array(), acc + stride - 1)
            return when(predicate(boundary), acc + stride).otherwise(acc)

        strides = [1 << bit for bit in range(len(self.cuts).bit_length(), -1, -1)]
        return aggregate(lit(strides), lit(0), search_step, finish)


@dataclass(frozen=True)
class HotKeys:
    """Skew splits for stations and people; each is ``None`` if it has no hot keys.

    Splits only affect how work is distributed. Results are the same for any splits on these IDs.
    """

    stations: SkewSplit | None = None
    people: SkewSplit | None = None

    @property
    def timelines(self) -> SkewSplit | None:
        """The split for (station, person) timelines, which can only be hot if both IDs are."""
        if self.stations is None or self.people is None:
            return None
        return replace(self.people, rows=self.stations.rows & self.people.rows)

    def n_parts(self, *id_columns: str) -> Column:
        """Return the number of salt buckets for each row's key in a join on ``id_columns``."""
        splits = dict(zip(_ID_COLUMNS, (self.stations, self.people)))
        if any(splits.get(column) is None for column in id_columns):
            return lit(1)
        return reduce(least, (splits[column].n_parts for column in id_columns))


# For tables that have few rows per ID by construction.
NO_HOT_KEYS = HotKeys()


def get_sample_fraction(events: DataFrame) -> float:
    """Return the sampling fraction needed to detect hot keys."""
    return min(_SAMPLED_ROWS_PER_HOT_KEY / _get_hot_key_threshold(events), 1.0)


def sample_events(events: DataFrame) -> DataFrame:
    """Sample event IDs and timestamps for hot key detection."""
    return events.select(*_ID_COLUMNS, "ts").sample(
        fraction=get_sample_fraction(events), seed=0
    )


def find_hot_keys(events: DataFrame) -> HotKeys:
    """Detect hot keys in a single scan of the events."""
    sample = sample_events(events).persist()
    try:
        return find_hot_keys_in_sample(sample)
    finally:
        sample.unpersist()


def find_hot_keys_in_sample(sample: DataFrame) -> HotKeys:
    """Detect a log's hot keys from the output of ``sample_events``.

    An ID is hot if it has at least ``spark.crosspaths.hotKeyRows`` rows and fills at least one
    part. The number of parts therefore bounds the IDs and timestamps collected to the driver,
    regardless of log size.
    """
    splits, rows_per_part = _build_join_splits(
        sample, _ID_COLUMNS, count("*"), _get_hot_sample_threshold(sample)
    )
    if not splits:
        return NO_HOT_KEYS

    timestamps = (
        sample.filter(reduce(operator.or_, (split.rows for split in splits.values())))
        .select("ts")
        .dropna()
        .sample(fraction=min(_SAMPLED_TIMES_PER_CUT / rows_per_part, 1.0), seed=0)
    )
    boundaries = sorted(row["ts"] for row in timestamps.collect())[
        ::_SAMPLED_TIMES_PER_CUT
    ]
    splits = {
        column: replace(split, cuts=boundaries) for column, split in splits.items()
    }
    return HotKeys(*map(splits.get, _ID_COLUMNS))


def find_hot_stations(station_sizes: DataFrame) -> HotKeys:
    """Detect hot keys for station joins from each station's exact row count, ``n_rows``."""
    threshold = _get_hot_key_threshold(station_sizes)
    splits, _ = _build_join_splits(
        station_sizes, ["station_id"], F.sum("n_rows"), threshold
    )
    return HotKeys(stations=splits.get("station_id"))


def find_hot_stations_in_sample(stations: DataFrame) -> HotKeys:
    """Detect hot stations like ``find_hot_stations``, but from sampled row counts.

    ``n_sampled`` is each station's row count at the sampling fraction of ``sample_events``.
    """
    threshold = _get_hot_sample_threshold(stations)
    splits, _ = _build_join_splits(
        stations, ["station_id"], F.sum("n_sampled"), threshold
    )
    return HotKeys(stations=splits.get("station_id"))


def compute_salt_counts(df: DataFrame, keys: Sequence[str]) -> Column:
    """Compute ``HotKeys.n_parts`` for any table and keys in one pass over the key columns."""
    key = concat_ws(":", *keys)
    sample = df.select(key.alias("key")).sample(
        fraction=get_sample_fraction(df), seed=0
    )
    hot_ids, _ = _find_hot_ids(
        sample, ["key"], count("*"), _get_hot_sample_threshold(df)
    )
    return _build_join_split(key, hot_ids["key"]).n_parts if hot_ids else lit(1)


def deduplicate_hot_keys(df: DataFrame, hot: SkewSplit | None) -> DataFrame:
    """Deduplicate only hot key rows, for steps where duplicates affect runtime but not results."""
    if hot is None:
        return df
    return df.filter(~hot.rows).unionByName(df.filter(hot.rows).distinct())


def _get_hot_key_threshold(df: DataFrame) -> int:
    return max(
        int(df.sparkSession.conf.get(HOT_ROWS_SETTING, str(DEFAULT_HOT_ROWS))), 1
    )


def _get_hot_sample_threshold(df: DataFrame) -> int:
    return min(_get_hot_key_threshold(df), _SAMPLED_ROWS_PER_HOT_KEY)


def _find_hot_ids(
    df: DataFrame, columns: Sequence[str], size_expr: Column, min_size: int
) -> tuple[dict[str, _IdsByParts], float]:
    """Return each column's hot IDs, measured by the aggregate ``size_expr``, and the part size."""
    n_parts = max(_PARTS_PER_TASK * shuffle_partitions(df), _MIN_PARTS)
    largest_keys = (
        df.withColumn("any_id", lit(""))
        .unpivot(df.drop(*columns).columns, ["any_id", *columns], "column", "id")
        .groupBy("column", "id")
        .agg(size_expr.alias("size"))
        .filter(col("size") >= min_size)
        .orderBy(desc("size"))
        .limit(1 + len(columns) * n_parts)
        .collect()
    )
    part_size = largest_keys[0]["size"] / n_parts if largest_keys else 0
    hot_ids = defaultdict(lambda: defaultdict(list))
    for column, value, key_size in largest_keys:
        if column in columns and key_size >= part_size:
            hot_ids[column][1 << math.ceil(math.log2(key_size / part_size))].append(
                value
            )
    return hot_ids, part_size


def _build_join_splits(
    df: DataFrame, columns: Sequence[str], size_expr: Column, min_size: int
) -> tuple[dict[str, SkewSplit], float]:
    hot_ids, part_size = _find_hot_ids(df, columns, size_expr, min_size)
    return {
        column: _build_join_split(col(column), ids) for column, ids in hot_ids.items()
    }, part_size


def _build_join_split(key: Column, ids_by_parts: _IdsByParts) -> SkewSplit:
    def isin_null_safe(ids: list[str | None]) -> Column:
        matches_non_null = key.isin([value for value in ids if value is not None])
        return when(key.isNull(), None in ids).otherwise(matches_non_null)

    n_parts = (when(isin_null_safe(ids), parts) for parts, ids in ids_by_parts.items())
    all_ids = [value for ids in ids_by_parts.values() for value in ids]
    return SkewSplit(isin_null_safe(all_ids), coalesce(*n_parts, lit(1)), cuts=())
