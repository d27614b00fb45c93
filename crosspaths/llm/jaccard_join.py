"""Self-join a corpus on the Jaccard similarity of word n-grams, using MinHash LSH.

1. Deduplicate documents with identical n-gram sets to one representative per set.
2. Shuffle the representatives by band hash. Those that share a bucket are candidates.
3. Fetch text for the candidates only and group them into blocks of bounded size. For oversized
   families, ``families`` resolves the pairs it can by comparing each member to a shared template.
4. Form a tile from every two blocks with unresolved pairs. A task verifies a tile's candidate pairs
   on their full n-gram sets, which are encoded as template diffs within an oversized family. Each
   pair belongs to at most one tile, regardless of how many bands it shares.

Buckets are never capped and candidate pairs are never materialized as rows: a skewed bucket just
spans more blocks, and each tile emits one row per document.
"""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
    struct,
)

from crosspaths.graphs.components import connected_components
from crosspaths.llm import families
from crosspaths.llm.batches import map_blocks
from crosspaths.llm.columns import document_key, null_to_empty, row_hash, row_struct
from crosspaths.llm.minhash import SimilarityConfig, compute_ngram_sets
from crosspaths.llm.tiles import find_links_in_tile, list_links, summarize_links
from crosspaths.operators.joins import salted_lookup
from crosspaths.operators.sieve import sift
from crosspaths.session import shuffle_partitions
from crosspaths.sources.scratch import materialize, release


class JaccardJoin:
    """Find near-duplicate links in ``docs(doc_id, text)``. Candidates are computed on construction.

    Words are lowercased and texts are never truncated. A text shorter than one n-gram is linked
    only to texts with the same words. Null or blank texts have no links. Duplicate rows and rows
    with a null or non-unique id each count as a separate document. Other columns are ignored, and
    empty input produces empty results.

    Each block is limited to about ``block_docs`` documents and ``block_bytes`` bytes of text or
    template diffs, which bounds per-task memory. These limits do not affect the links found, except
    that oversized families also yield the rare links that LSH banding misses.
    """

    def __init__(
        self,
        docs: DataFrame,
        similarity: SimilarityConfig = SimilarityConfig(),
        *,
        block_docs: int = 1_024,
        block_bytes: int = 2 << 20,
    ) -> None:
        self._docs = docs
        self._similarity = similarity
        self._block_docs = block_docs
        texts = docs.select(
            document_key().alias("key"), null_to_empty("text").alias("text")
        )
        self._signed = materialize(_compute_signatures(texts, similarity), "signatures")
        self._sets = materialize(_deduplicate_sets(self._signed), "ngram-sets")
        load = greatest(col("n_bytes") / block_bytes, lit(1 / block_docs))
        candidates = materialize(
            _find_candidates(self._sets).withColumn(
                "load", load.cast("decimal(20, 9)")
            ),
            "candidates",
        )
        possible_matches, _ = sift(texts, candidates, "key")
        unique_texts = possible_matches.repartition("key").dropDuplicates(["key"])
        members = unique_texts.join(families.assign_families(candidates), "key")
        self._members = materialize(members, "members")
        oversized = self._members.filter(col("family_load") > 1)
        self._compared = materialize(
            families.compare_with_templates(oversized, similarity), "crowds"
        )
        block_assignments = families.assign_blocks(
            self._members, self._compared, block_bytes
        )
        self._placed = materialize(block_assignments, "blocks")
        release(candidates)

    def classes(self) -> DataFrame:
        """Return ``doc_id, class_id, class_size, n_links`` for each document.

        A class is a connected component of the link graph, identified by its smallest ``doc_id``.
        ``n_links`` counts the other documents directly similar to this one, including exact
        duplicates.
        """
        return self._classified().select(
            col("key.doc_id").alias("doc_id"),
            col("leader.doc_id").alias("class_id"),
            "class_size",
            "n_links",
        )

    def one_per_class(self) -> DataFrame:
        """Deduplicate the input, keeping the full row with the smallest ``doc_id`` in each class.

        Rows without duplicates pass through without a shuffle.
        """
        is_leader = col("leads")
        duplicate_keys = materialize(
            self._classified()
            .filter(col("class_size") > 1)
            .select("key", (col("key") == col("leader")).alias("leads"))
            .distinct(),
            "copies",
        )
        keyed_rows = self._docs.select(
            document_key().alias("key"),
            row_hash(self._docs).alias("row_hash"),
            row_struct(self._docs).alias("row"),
        )
        possible_duplicates, unique_rows = sift(keyed_rows, duplicate_keys, "key")
        deduplicated = (
            possible_duplicates.join(duplicate_keys, "key", "left")
            .filter(is_leader.isNull() | is_leader)
            .withColumn(
                "turn", row_number().over(Window.partitionBy("key").orderBy("row_hash"))
            )
            .filter(is_leader.isNull() | (col("turn") == 1))
        )
        return unique_rows.select("row.*").union(deduplicated.select("row.*"))

    def pairs(self) -> DataFrame:
        """Return all linked representative pairs as ``doc_id <= other_id``, with ``jaccard``."""
        tiles = self.tiles(within_cores=True)
        return self._verified(
            tiles, list_links, "one long, other long, jaccard double"
        ).select(
            least("one", "other").alias("doc_id"),
            greatest("one", "other").alias("other_id"),
            "jaccard",
        )

    def representatives(self) -> DataFrame:
        """Map each non-blank document to the ``representative_id`` used for it in ``pairs``."""
        lookup = self._sets.select(
            "fingerprint", col("key.doc_id").alias("representative_id")
        )
        return salted_lookup(
            self._documents(), lookup, ["fingerprint"], col("key")
        ).select("key.doc_id", "representative_id")

    def tiles(self, *, within_cores: bool = False) -> DataFrame:
        """Return each candidate's text or diff, replicated to its tiles for verification."""
        members = self._members.select(
            "node", "key.doc_id", "copies", "buckets", "text"
        )
        contents = members.join(
            self._compared.drop("role").hint("merge"), "node", "left"
        )
        return families.replicate_to_tiles(
            self._placed, contents, within_cores=within_cores
        )

    def _documents(self) -> DataFrame:
        return self._signed.select("key", "fingerprint")

    def _verified(
        self, tiles: DataFrame, build_output: Callable, schema: str
    ) -> DataFrame:
        similarity = self._similarity
        block_docs = self._block_docs

        def verify_tile(tile: pa.Table) -> pa.Table:
            return build_output(tile, find_links_in_tile(tile, similarity, block_docs))

        partitioned = tiles.repartition(shuffle_partitions(tiles), *families.TILE_KEYS)
        return partitioned.groupBy(families.TILE_KEYS).applyInArrow(verify_tile, schema)

    def _classified(self) -> DataFrame:
        """Return each document's ``key``, class ``leader`` key, ``class_size`` and ``n_links``."""
        core_links = self._placed.filter(col("role") == families.CORE).select(
            "node", "first_node", col("n_docs") - col("copies")
        )
        schema = "node long, root long, n_linked long"
        link_summaries = materialize(
            self._verified(self.tiles(), summarize_links, schema).union(core_links),
            "links",
        )
        components = connected_components(
            link_summaries.groupBy("node").agg(F.sum("n_linked").alias("n_linked")),
            link_summaries.select(
                col("node").alias("source"), col("root").alias("target")
            ),
        )
        sets = self._sets.select("node", "fingerprint", "key", "copies")
        linked_sets = materialize(sets.join(components, "node"), "linked-sets")
        classes = linked_sets.groupBy("group").agg(
            _min_key().alias("leader"), F.sum("copies").alias("class_size")
        )
        near_duplicates = salted_lookup(
            linked_sets.select("node", "group", "n_linked"),
            classes,
            ["group"],
            col("node"),
        )
        class_assignments = (
            sets.join(near_duplicates, "node", "left")
            .select(
                "fingerprint",
                coalesce("leader", "key").alias("leader"),
                coalesce("class_size", "copies").alias("class_size"),
                (col("copies") - 1 + coalesce("n_linked", lit(0))).alias("n_links"),
            )
            .filter(col("n_links") > 0)
        )
        defaults = {"leader": col("key"), "class_size": lit(1), "n_links": lit(0)}
        return salted_lookup(
            self._documents(), class_assignments, ["fingerprint"], col("key"), "left"
        ).withColumns({name: coalesce(name, value) for name, value in defaults.items()})


def _compute_signatures(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute each document's 128-bit n-gram set ``fingerprint``, byte size and LSH buckets."""
    banding = similarity.banding

    def hash_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        sets = compute_ngram_sets(batch["text"], similarity.ngram_words)
        fingerprints = [
            xxhash.xxh3_128_digest(ngrams) if len(ngrams) else None for ngrams in sets
        ]
        return pa.record_batch(
            {
                "key": batch["key"],
                "fingerprint": pa.array(fingerprints, pa.binary()),
                "n_bytes": pc.binary_length(batch["text"]).cast(pa.int64()),
                "buckets": pa.array(
                    [banding.buckets(ngrams) for ngrams in sets], pa.list_(pa.int64())
                ),
            }
        )

    return map_blocks(
        texts,
        hash_batch,
        "key struct<doc_id: long, text_hash: long>, fingerprint binary, n_bytes long, "
        "buckets array<long>",
    )


def _min_key() -> Column:
    """Return the smallest ``key`` in a group, ordering null ids last."""
    return F.min(struct(col("key.doc_id").isNull(), "key"))["key"]


def _deduplicate_sets(signatures: DataFrame) -> DataFrame:
    """Return one row per n-gram set, with a ``node`` id that is stable once materialized."""
    return (
        signatures.filter(col("fingerprint").isNotNull())
        .groupBy("fingerprint")
        .agg(
            _min_key().alias("key"),
            count("*").alias("copies"),
            F.max("n_bytes").alias("n_bytes"),
            first("buckets").alias("buckets"),
        )
        .withColumn("node", monotonically_increasing_id())
    )


def _find_candidates(sets: DataFrame) -> DataFrame:
    """Return the n-gram sets that share an LSH bucket with another set.

    Only shared buckets are kept, and ``reach`` is the sum of their sizes.
    """
    node_buckets = sets.select("node", explode("buckets").alias("bucket"))
    shared_buckets = materialize(
        node_buckets.groupBy("bucket").count().filter(col("count") > 1), "buckets"
    )
    possible_matches, _ = sift(node_buckets, shared_buckets, "bucket")
    return (
        salted_lookup(possible_matches, shared_buckets, ["bucket"], col("node"))
        .groupBy("node")
        .agg(collect_list("bucket").alias("buckets"), F.sum("count").alias("reach"))
        .join(sets.select("node", "key", "copies", "n_bytes"), "node")
    )
