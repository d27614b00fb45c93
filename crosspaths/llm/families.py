"""Partition similarity join candidates into blocks so that few block pairs need comparing.

Candidates that share buckets form a cluster, called a family. A family too large for one block is
first compared with its template, the n-grams present in most members. This takes linear time and
resolves two common kinds of large cluster exactly, without pairwise comparisons:

- ``CORE`` members are so close to the template that any two of them must be similar.
- ``LONER`` members have so many unique n-grams that they cannot be similar to any other member.

Only unresolved pairs are verified. Within such a family this does not need the texts: the symmetric
difference of two members equals that of their differences from the template, which are small.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from crosspaths.llm.batches import map_blocks
from crosspaths.llm.minhash import SimilarityConfig, compute_ngram_sets
from crosspaths.operators.joins import salted_lookup
from crosspaths.session import shuffle_partitions
from crosspaths.sources.scratch import materialize

CORE, LONER, OPEN = "core", "loner", "open"

TILE_KEYS = ["low_block", "high_block"]

# Margin, in n-grams, by which a bound must hold so that rounding errors cannot affect the result.
_MARGIN = 1e-6

# Fixed size of a member's row, excluding its difference, in 8-byte values.
_FIXED_NUMBERS = 8


def assign_families(candidates: DataFrame) -> DataFrame:
    """Add ``family`` and its size and load to ``candidates(node, buckets, reach, load)``.

    A candidate's hub is the candidate with the highest reach in any of its buckets. The family id
    is that hub's own hub; the second hop also captures peripheral members of a cluster.
    """
    node = col("node")
    node_buckets_df = candidates.select(
        "node", "reach", "load", explode("buckets").alias("bucket")
    )
    bucket_hubs_df = node_buckets_df.groupBy("bucket").agg(
        F.max(struct("reach", "node")).alias("hub")
    )
    node_hubs_df = materialize(
        salted_lookup(node_buckets_df, bucket_hubs_df, ["bucket"], node)
        .groupBy("node", "load")
        .agg(F.max("hub")["node"].alias("hub")),
        "hubs",
    )
    hub_families_df = node_hubs_df.select("node", "hub").toDF("hub", "family")
    members_df = materialize(
        salted_lookup(node_hubs_df, hub_families_df, ["hub"], node), "families"
    )
    sizes_df = members_df.groupBy("family").agg(
        count("*").alias("family_size"), F.sum("load").alias("family_load")
    )
    return candidates.join(
        salted_lookup(members_df.drop("load"), sizes_df, ["family"], node), "node"
    )


def assign_blocks(
    members: DataFrame, template_diffs: DataFrame, block_bytes: int
) -> DataFrame:
    """Assign each member a ``group`` by ``family`` and ``role``, and compute its block counts.

    A group's texts are split into ``n_blocks``, each with a load of at most about 1. Members in
    ``template_diffs`` are also split into ``n_inner_blocks`` of differences: enough to keep every
    task busy, and more only if their size requires it. ``first_node`` is the group's minimum node,
    and ``n_docs`` is its document count.
    """
    n_bytes = 8 * (array_size("difference") + _FIXED_NUMBERS)
    roles_df = materialize(
        members.select("node", "family", "copies", "load", "buckets")
        .join(
            template_diffs.select("node", "role", n_bytes.alias("n_bytes")),
            "node",
            "left",
        )
        .fillna(OPEN, ["role"]),
        "roles",
    )
    n_blocks = ceil(F.sum("load")).cast("long")
    min_blocks = ceil(F.sum("n_bytes") / block_bytes)
    target_blocks = least(
        n_blocks, lit(math.ceil(math.sqrt(2 * shuffle_partitions(members))))
    )
    groups_df = roles_df.groupBy("family", "role").agg(
        n_blocks.alias("n_blocks"),
        when(min_blocks > 0, greatest(min_blocks, target_blocks)).alias(
            "n_inner_blocks"
        ),
        F.min("node").alias("first_node"),
        F.sum("copies").alias("n_docs"),
    )
    return salted_lookup(
        roles_df, groups_df, ["family", "role"], col("node")
    ).withColumn("group", struct("family", "role", "n_blocks", "n_inner_blocks"))


def replicate_to_tiles(
    assignments: DataFrame, contents: DataFrame, *, within_cores: bool
) -> DataFrame:
    """Replicate each member's ``contents`` and ``block`` once per block it must be compared with.

    A member is compared with the blocks of every group it shares a bucket with, unless their roles
    already determine the result. Rows for inner blocks carry ``difference``; all other rows carry
    ``text`` and ``buckets``.
    """
    node_buckets_df = assignments.select(
        "node", "group", explode("buckets").alias("bucket")
    )
    bucket_groups_df = node_buckets_df.select(
        "bucket", col("group").alias("other")
    ).distinct()
    is_same_family = col("group.family") == col("other.family")
    is_inner = is_same_family & col("group.n_inner_blocks").isNotNull()
    role = col("group.role")
    other_role = col("other.role")
    is_resolved = (role == LONER) | (other_role == LONER)
    if not within_cores:
        is_resolved |= (role == CORE) & (other_role == CORE)

    def get_block_count(group: str) -> Column:
        return when(is_inner, col(group)["n_inner_blocks"]).otherwise(
            col(group)["n_blocks"]
        )

    block = xxhash64(
        "group", is_inner, pmod(xxhash64("node"), get_block_count("group"))
    )
    other_block = xxhash64("other", is_inner, "block_no")
    return (
        salted_lookup(node_buckets_df, bucket_groups_df, ["bucket"], col("node"))
        .filter(~(is_same_family & is_resolved))
        .select("node", "group", "other")
        .distinct()
        .join(contents.hint("merge"), "node")
        .withColumn("block_no", explode(sequence(lit(0), get_block_count("other") - 1)))
        .withColumns(
            {
                "difference": when(is_inner, col("difference")),
                "text": when(~is_inner, col("text")),
                "buckets": when(~is_inner, col("buckets")),
                "block": block,
                "low_block": least(block, other_block),
                "high_block": greatest(block, other_block),
            }
        )
        .drop("group", "other", "block_no")
    )


def compare_with_templates(members: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Compute each member's ``role``, ``n_ngrams`` and ``difference`` from its family's template.

    ``difference`` is the symmetric difference of the n-gram sets, or null for ``LONER`` members.
    The intersection of two members is at least the template minus the n-grams either is missing,
    and their union is at most the template plus the n-grams either adds. A ``CORE`` member uses at
    most half of the slack that the similarity threshold allows under these bounds.
    """
    n_uses = col("n_uses")
    ngram_stats_df = materialize(
        _with_ngrams(members.select("node", "family", "family_size", "text"), config)
        .withColumn("ngram", explode("ngrams"))
        .groupBy("family", "family_size", "ngram")
        .agg(count("*").alias("n_uses"), F.min("node").alias("node"))
        .filter((n_uses == 1) | (2 * n_uses > col("family_size")))
        .groupBy("family", when(n_uses == 1, col("node")).alias("node"))
        .agg(
            count("*").alias("n_own"),
            collect_list(when(n_uses > 1, col("ngram"))).alias("template"),
        ),
        "templates",
    )
    templates_df = ngram_stats_df.filter(col("node").isNull()).select(
        "family", "template"
    )
    texts_df = members.select("node", "family", "text")
    joined_df = salted_lookup(texts_df, templates_df, ["family"], col("node"), "left")
    ngrams = col("ngrams")
    template = coalesce("template", array())
    diffs_df = _with_ngrams(joined_df, config).select(
        "node",
        array_size(ngrams).alias("n_ngrams"),
        array_size(template).alias("n_template"),
        array_except(template, ngrams).alias("lacking"),
        array_except(ngrams, template).alias("added"),
    )

    n_ngrams, n_template, missing, added = map(col, diffs_df.columns[1:])
    threshold = config.threshold
    slack_used = array_size(missing) + threshold * array_size(added)
    role = (
        when(slack_used + _MARGIN < (1 - threshold) * n_template / 2, CORE)
        .when(n_ngrams - col("n_own") + _MARGIN < threshold * n_ngrams, LONER)
        .otherwise(OPEN)
    )
    difference = when(role != LONER, concat(missing, added))
    return diffs_df.join(ngram_stats_df.select("node", "n_own"), "node", "left").select(
        "node", role.alias("role"), "n_ngrams", difference.alias("difference")
    )


def _with_ngrams(df: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Replace ``text`` with ``ngrams``, the hashes of its distinct n-grams."""

    def extract_ngrams(block: pa.RecordBatch) -> pa.RecordBatch:
        ngram_sets = [
            hashes.view(np.int64)
            for hashes in compute_ngram_sets(block["text"], config.ngram_words)
        ]
        ngrams = pa.array(ngram_sets, pa.list_(pa.int64()))
        return block.drop_columns("text").append_column("ngrams", ngrams)

    return map_blocks(
        df, extract_ngrams, f"{df.drop('text').schema.toDDL()}, ngrams array<long>"
    )
