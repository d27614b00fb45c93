"""Exact top-k inner product search over candidates sorted by descending norm.

The sorted candidates are partitioned into shards and the queries into blocks. Each task processes a
tile of one block and one shard. Every query first searches the shard with the largest norms. Its
k-th best score there becomes its threshold (the ``floor`` column), and it is then routed only to
shards whose norms are large enough to reach that threshold. Within a task, SVD-rotated partial sums
prune most pairs before exact scoring.

Nothing that grows with the data is broadcast or collected.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc_nulls_last,
    coalesce,
    col,
    count,
    dense_rank,
    desc,
    explode,
    expr,
    floor,
    forall,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    sqrt,
    transform,
    when,
    xxhash64,
)

from crosspaths.llm.batches import Batches, prepare_workers
from crosspaths.llm.offsets import with_offsets
from crosspaths.llm.vector_scan import (
    NO_FLOOR,
    SLACK,
    Vectors,
    find_top_k_matches,
    to_padded_matrix,
)
from crosspaths.session import shuffle_partitions
from crosspaths.sources.scratch import materialize, materialize_with_metrics, release

MAX_DIMENSIONS = 4_096

_MAX_NORM = 2.0**31
_MAX_NORM_STEPS = 1_024


def quantize(vector: Column | str, scale: int) -> Column:
    """Return ``floor(scale * x)`` for each component, or null if any is null or non-finite."""
    doubles = transform(vector, lambda x: x.cast("double"))
    is_finite = forall(doubles, lambda x: F.abs(x) < math.inf)
    return when(is_finite, transform(doubles, lambda x: floor(x * scale)))


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    skip_own_id: bool = True,
    energy: float = 0.8,
    tile_values: int = 1 << 21,
) -> DataFrame:
    """Return the top ``k`` candidates for each query, as ``query_id, rank, vec_id, score``.

    Both inputs have ``vec_id`` and an integer ``vector``. Scores are exact, and ties go to the
    smaller ``vec_id``. Partial sums use the leading singular vectors that capture the fraction
    ``energy`` of the candidates' total squared norm. Each task holds about ``tile_values``
    components from each input. Neither setting affects the result.

    Rows with a null id, vector or component are excluded. Short vectors are zero-padded. Duplicate
    candidate rows count as separate candidates, while query rows with the same id share one
    ranking. If there are fewer than ``k`` candidates, all are returned, and empty input returns no
    rows. Extra columns are ignored. Raises an error if a norm is large enough that a score could
    overflow.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    prepare_workers(queries.sparkSession)
    valid_queries, n_queries, query_width = _prepare_vectors(
        queries.select("vec_id", "vector").distinct()
    )
    valid_candidates, n_candidates, candidate_width = _prepare_vectors(
        _limit_duplicates(candidates, k + 1)
    )
    width = max(query_width, candidate_width)
    basis = queries.sparkSession.sparkContext.broadcast(
        _singular_basis(valid_candidates, width, energy)
    )

    def get_tile_size(n_rows: int) -> int:
        """Return the rows per tile for one input: as many as fit without leaving tasks idle."""
        balanced_size = -(-n_rows // math.isqrt(shuffle_partitions(valid_queries)))
        return max(min(tile_values // width, balanced_size), 1)

    shard_size = max(get_tile_size(n_candidates), 2 * k)
    n_blocks = max(-(-n_queries // get_tile_size(n_queries)), 1)
    by_norm = with_offsets(valid_candidates, [desc("norm"), "vec_id"], place=lit(1))
    shards = materialize(
        by_norm.withColumn("shard", expr(f"place div {shard_size}")), "shards"
    )
    release(valid_candidates)
    blocks = valid_queries.withColumn("block", pmod(xxhash64("vec_id"), lit(n_blocks)))

    def search_tile(block: pa.Table, shard: pa.Table) -> pa.Table:
        matches = find_top_k_matches(
            Vectors.of(block, *basis.value),
            block["floor"].to_numpy(),
            Vectors.of(shard.sort_by("place"), *basis.value),
            k,
            skip_own_id,
        )
        return pa.table(list(matches), ["query_id", "vec_id", "score"])

    def search(query_rows: DataFrame, candidate_rows: DataFrame) -> DataFrame:
        tile_keys = ["block", "shard"]
        n_partitions = shuffle_partitions(valid_queries)
        grouped = [
            df.repartition(n_partitions, *tile_keys).groupBy(*tile_keys)
            for df in (query_rows, candidate_rows)
        ]
        schema = "query_id long, vec_id long, score long"
        return grouped[0].cogroup(grouped[1]).applyInArrow(search_tile, schema)

    initial_queries = blocks.withColumns(
        {"shard": lit(0).cast("long"), "floor": lit(NO_FLOOR)}
    )
    block_ids = explode(sequence(lit(0), lit(n_blocks - 1).cast("long")))
    first_shard = shards.filter(col("shard") == 0).repartition(
        shuffle_partitions(shards)
    )
    initial_matches = materialize(
        search(initial_queries, first_shard.withColumn("block", block_ids)),
        "first-matches",
    )

    routed_queries = _route_to_remaining_shards(
        blocks, initial_matches, shards, k, shard_size, n_candidates
    )
    tiles = routed_queries.select(col("block").alias("visitor"), "shard").distinct()
    remaining_matches = search(
        routed_queries,
        shards.join(tiles, "shard").withColumnRenamed("visitor", "block"),
    )
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return (
        initial_matches.unionByName(remaining_matches)
        .select(
            "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
        )
        .filter(col("rank") <= k)
    )


def _limit_duplicates(vectors: DataFrame, max_ids: int) -> DataFrame:
    """Keep the ``max_ids`` smallest ids per distinct vector; larger ids always lose the tie-break.

    Spark also applies this limit before the shuffle, so heavily duplicated vectors cause no skew.
    """
    window = Window.partitionBy("vector").orderBy(asc_nulls_last("vec_id"))
    ranked = vectors.select("vec_id", "vector", dense_rank().over(window).alias("rank"))
    return ranked.filter(col("rank") <= max_ids)


def _prepare_vectors(vectors: DataFrame) -> tuple[DataFrame, int, int]:
    """Return the valid rows with a ``norm`` column, their count and their maximum dimension."""
    vector = col("vector").cast("array<long>")
    squared_norm = aggregate(
        vector, lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    valid_vectors, metrics = materialize_with_metrics(
        vectors.filter(col("vec_id").isNotNull() & forall(vector, isnotnull)).select(
            col("vec_id").cast("long"),
            vector.alias("vector"),
            sqrt(squared_norm).alias("norm"),
        ),
        "vectors",
        n_rows=count("*"),
        width=greatest(F.max(size("vector")), lit(1)),
        norm=coalesce(F.max("norm"), lit(0.0)),
    )
    if metrics["width"] > MAX_DIMENSIONS or metrics["norm"] > _MAX_NORM:
        raise ValueError(
            f"vectors may have {MAX_DIMENSIONS} components and a length of 2^31"
        )
    return valid_vectors, metrics["n_rows"], metrics["width"]


def _singular_basis(
    vectors: DataFrame, width: int, energy: float
) -> tuple[np.ndarray, int]:
    """Return the right singular vectors, leading first, and the count that captures ``energy``."""

    def compute_partial_gram(batches: Batches) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((width, width))
        for batch in batches:
            values = to_padded_matrix(batch["vector"], width).astype(np.float64)
            gram += values.T @ values
        cells = np.flatnonzero(np.tril(gram))
        yield pa.record_batch([cells, gram.flat[cells]], ["cell", "value"])

    cells = (
        vectors.select("vector")
        .mapInArrow(compute_partial_gram, "cell long, value double")
        .groupBy("cell")
        .agg(F.sum("value").alias("value"))
        .toArrow()
    )
    gram = np.zeros((width, width))
    gram.flat[cells["cell"].to_numpy()] = cells["value"].to_numpy()
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    cum_energy = np.cumsum(eigenvalues[::-1].clip(0))
    return (
        eigenvectors[:, ::-1].copy(),
        int(np.searchsorted(cum_energy, energy * cum_energy[-1])) + 1,
    )


def _route_to_remaining_shards(
    blocks: DataFrame,
    initial_matches: DataFrame,
    shards: DataFrame,
    k: int,
    shard_size: int,
    n_rows: int,
) -> DataFrame:
    """Emit each query with its score threshold, once per remaining shard that could reach it."""
    n_shards = -(-n_rows // shard_size)
    stride = max(-(-n_shards // _MAX_NORM_STEPS), 1)
    boundaries = (
        shards.filter(col("place") % (stride * shard_size) == 0)
        .select("norm")
        .collect()
    )
    max_norms = lit([row["norm"] for row in boundaries]).cast("array<double>")
    thresholds = (
        initial_matches.groupBy(col("query_id").alias("vec_id"))
        .agg(F.min("score").alias("floor"), count("*").alias("n_found"))
        .filter(col("n_found") >= k)
    )
    eligible = F.filter(
        max_norms, lambda norm: norm * col("norm") * (1 + SLACK) >= col("floor")
    )
    return (
        blocks.join(thresholds, "vec_id", "left")
        .withColumn("floor", coalesce("floor", lit(NO_FLOOR)))
        .withColumn(
            "last", least(size(eligible).cast("long") * stride, lit(n_shards)) - 1
        )
        .filter(col("last") >= 1)
        .select(
            *blocks.columns, "floor", explode(sequence(lit(1), "last")).alias("shard")
        )
    )
