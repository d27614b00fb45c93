"""Null-safe equi-joins on id columns.

No table is broadcast unless Spark estimates it to be small enough. ``lookup`` and ``salted_lookup``
handle skewed join keys by salting, without relying on adaptive query execution.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from crosspaths.operators.sieve import sift
from crosspaths.operators.skew import HotKeys, compute_salt_counts
from crosspaths.session import fits_broadcast, shuffle_partitions

LANE = "_lane"


def join_on(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    condition: Column | None = None,
) -> DataFrame:
    """Join on null-safe ``keys`` and an optional ``condition``, without duplicating key columns."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    predicates = [
        col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()
    ]
    if condition is not None:
        predicates.append(condition)
    joined = left.join(
        right.withColumnsRenamed(right_aliases), reduce(operator.and_, predicates), how
    )
    if how == "full":
        joined = joined.withColumns(
            {key: coalesce(key, alias) for key, alias in right_aliases.items()}
        )
    return joined.drop(*right_aliases.values())


def semi_join(rows: DataFrame, wanted: DataFrame, *keys: str) -> DataFrame:
    """Return the rows whose keys occur in ``wanted``, preserving duplicates."""
    return join_on(rows, wanted.select(*keys), keys, "left_semi")


def anti_join(rows: DataFrame, excluded: DataFrame, *keys: str) -> DataFrame:
    """Return the rows whose keys do not occur in ``excluded``."""
    return join_on(rows, excluded.select(*keys), keys, "left_anti")


def flag_matching(
    rows: DataFrame, members: DataFrame, *keys: str, name: str
) -> DataFrame:
    """Add a non-null column ``name`` indicating whether the row's keys occur in ``members``."""
    flagged_keys = members.select(*keys).distinct().withColumn(name, lit(True))
    return join_on(rows, flagged_keys, keys, "left").withColumn(
        name, col(name).isNotNull()
    )


def lookup(
    rows: DataFrame,
    listed: DataFrame,
    key: str | Sequence[str],
    how: str = "inner",
    hot: HotKeys | None = None,
    *,
    deal_by: Sequence[str] = ("station_id", "person_id"),
) -> DataFrame:
    """Join a lookup table of stations, people or timelines to a log whose keys may be skewed.

    Spark broadcasts ``listed`` if it is small enough. Otherwise, each hot key is salted in
    proportion to its row count, and only its lookup row is replicated. If the ``hot`` keys are not
    given, an extra pass over the key columns of ``rows`` finds them. A row's salt is derived from
    its partition id and whichever ``deal_by`` columns are present.
    """
    keys = [key] if isinstance(key, str) else list(key)
    if fits_broadcast(listed):
        return join_on(rows, listed, keys, how)
    n_salts = hot.n_parts(*keys) if hot else compute_salt_counts(rows, keys)
    # Unlike a row counter, this hash gives a row the same salt when its task is retried.
    salt_cols = (name for name in deal_by if name in rows.columns)
    salt_hash = F.hash(spark_partition_id(), *salt_cols)
    return join_in_lanes(rows, listed, keys, how, n_salts, salt_hash).drop(LANE)


def bloom_prefilter(
    rows: DataFrame, listed: DataFrame, key: str | Sequence[str]
) -> DataFrame:
    """Drop most unmatched rows with a Bloom filter if ``lookup`` would have to shuffle them."""
    return rows if fits_broadcast(listed) else sift(rows, listed, key)[0]


def skew_aware_semi_join(
    rows: DataFrame, listed: DataFrame, keys: Sequence[str], hot: HotKeys | None = None
) -> DataFrame:
    """Like ``semi_join``, but drop most unmatched rows before any shuffle and salt hot keys."""
    listed = listed.select(*keys)
    return lookup(bloom_prefilter(rows, listed, keys), listed, keys, "left_semi", hot)


def join_in_lanes(
    rows: DataFrame,
    listed: DataFrame,
    keys: Sequence[str],
    how: str,
    n_lanes: Column,
    spread_by: Column,
) -> DataFrame:
    """Salt rows by ``spread_by`` modulo ``n_lanes`` and join to ``listed``, replicated per salt.

    The result is partitioned by the salted key column ``LANE`` and the keys after the first.
    Downstream steps can reuse this partitioning.
    """

    def build_salted_key(salt: Column) -> Column:
        return concat_ws(":", keys[0], salt.cast("string"))

    replicated = (
        listed.withColumn("_copy", explode(sequence(lit(0), n_lanes - 1)))
        .withColumn("_copy", build_salted_key(col("_copy")))
        .drop(keys[0])
        .hint("shuffle_hash")
    )
    salted = rows.withColumn(LANE, build_salted_key(pmod(spread_by, n_lanes)))
    return join_on(salted, replicated, keys[1:], how, col(LANE) == col("_copy")).drop(
        "_copy"
    )


def salted_lookup(
    rows: DataFrame,
    lookup_table: DataFrame,
    keys: Sequence[str],
    spread_by: Column,
    how: str = "inner",
) -> DataFrame:
    """Join a ``lookup_table`` with one row per key to ``rows``, in which any key may be skewed.

    Each key's rows are salted across all shuffle partitions by ``spread_by``, and its lookup row is
    replicated only for the salts that occur. ``rows`` is read twice.
    """
    salt = pmod(xxhash64(spread_by), lit(shuffle_partitions(rows)))
    salted = rows.withColumn("_salt", salt)
    replicated = join_on(salted.select(*keys, "_salt").distinct(), lookup_table, keys)
    return join_on(salted, replicated, [*keys, "_salt"], how).drop("_salt")
