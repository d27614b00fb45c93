"""Term distribution divergence between the sources of each language, and its top contributing terms.

The metric is triangular discrimination, the sum over terms of (p - q)^2 / (p + q), on smoothed
probabilities scaled by 10^9. It uses integer arithmetic, so results are exact and deterministic.

Smoothing gives every term a nonzero probability in every source, but the dense source-by-term
matrix is never built. Each pair starts from a baseline that treats the whole vocabulary as unseen
in both sources, and two corrections are applied:

1. For each term that one source uses, assuming the other does not. This depends only on the term's
   count, so a source's terms are grouped by count.
2. For each term that both use. These corrections come from a frequent-pattern tree (FP-tree) of
   posting lists, where each term's list holds the sorted sources that use it and their probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_distinct,
    desc,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
    size,
    sort_array,
    stack,
    struct,
    when,
)

from crosspaths.functions.times import int_div
from crosspaths.llm.batches import Batches
from crosspaths.llm.columns import null_to_empty
from crosspaths.llm.pattern_tree import PatternTree
from crosspaths.llm.term_counts import count_terms
from crosspaths.operators.joins import lookup
from crosspaths.session import shuffle_partitions
from crosspaths.sources.scratch import materialize

# Fixed-point scale, representing a probability of 1. Its square still fits in 64 bits.
WHOLE = 1_000_000_000

_GROUP = ["lang", "source"]
_PAIR = ["group_no", "other_no"]

# Posting lists that share a prefix of this length go to the same partition, and so the same tree.
# A shorter prefix may be common to very many lists, causing skew, and has few pairs to reuse.
_ITEMS_KEPT_TOGETHER = 8

# Number of source pairs whose corrections a task accumulates at a time.
_PAIRS_AT_ONCE = 1 << 21


class SourceAudit:
    """Term statistics for ``docs(text, lang, source)``. The constructor eagerly scans all text.

    A language's vocabulary is the V terms that appear in at least ``min_docs`` of its documents. In
    a source with N occurrences of vocabulary terms, a term that occurs ``count`` times has the scaled
    probability ``1 + floor(WHOLE * (count + smoothing) / (N + smoothing * V))``. The same formula
    applies at the language level.

    A null text, language or source is treated as an empty string. A source with no vocabulary terms
    gets a uniform distribution. Duplicate rows count as separate documents, other columns are
    ignored, ranking ties are broken by name in UTF-8 order, and empty input gives empty results.
    """

    def __init__(
        self, docs: DataFrame, *, min_docs: int = 10, smoothing: int = 2
    ) -> None:
        if smoothing < 1:
            raise ValueError("the smoothing must be a whole number from 1")
        self._smoothing = smoothing
        texts = docs.select(
            *(null_to_empty(name).alias(name) for name in (*_GROUP, "text"))
        )
        counts = materialize(count_terms(texts, min_docs), "term-counts")
        unseen_prob = self._share(lit(0), "n_uses")
        self._groups = materialize(
            _compute_group_sizes(texts, counts).withColumn("unused_share", unseen_prob),
            "sources",
        )
        self._shares = lookup(counts, self._groups, _GROUP).withColumn(
            "share", self._share(col("count"), "n_uses")
        )

    def pair_divergences(self) -> DataFrame:
        """Return ``(lang, source, other_source, divergence, rank)``, ranked by highest divergence.

        Each source is compared with every other source of its language over the full vocabulary.
        The divergence is 0 if the vocabulary is empty.
        """
        unordered_pairs = (
            self._if_nothing_were_shared()
            .union(self._corrections_for_shared_terms())
            .groupBy(least(*_PAIR).alias("low"), greatest(*_PAIR).alias("high"))
            .agg(F.sum("amount").alias("divergence"))
        )
        both_directions = stack(lit(2), "low", "high", "high", "low").alias(*_PAIR)
        other_names = self._groups.select("group_no", "source").toDF(
            "other_no", "other_source"
        )
        named_pairs = (
            unordered_pairs.select(both_directions, "divergence")
            .join(self._groups, "group_no")
            .join(other_names, "other_no")
        )
        return _rank_by_divergence(named_pairs, "other_source")

    def telling_terms(self, top: int = 10) -> DataFrame:
        """Return ``(lang, source, term, divergence, rank)`` for each source's most distinctive terms.

        Keeps the ``top`` terms that occur in the source and are overrepresented relative to its
        language.
        """
        prob = col("share")
        lang_prob = col("lang_share")
        overrepresented = (
            self._shares.withColumn(
                "lang_share", self._share(col("lang_count"), "n_lang_uses")
            )
            .filter(prob > lang_prob)
            .withColumn("divergence", _divergence_term(prob, lang_prob))
        )
        return _rank_by_divergence(overrepresented, "term").filter(col("rank") <= top)

    def _share(self, count: Column, total_col: str) -> Column:
        total = greatest(col(total_col) + self._smoothing * col("n_terms"), lit(1))
        return 1 + int_div(
            (count + self._smoothing).cast("decimal(20, 0)") * WHOLE, total
        )

    def _if_nothing_were_shared(self) -> DataFrame:
        """Return ``(group_no, other_no, amount)`` contributions, assuming no terms are shared."""
        source_cols = ["lang", "group_no", "unused_share"]
        observed = self._shares.groupBy(*source_cols, "share").agg(
            F.count("*").alias("n_alike")
        )
        vocab_sizes = self._groups.select(*source_cols, col("n_terms").alias("n_alike"))
        histogram = materialize(
            observed.unionByName(vocab_sizes, allowMissingColumns=True), "shares"
        )
        other_sources = self._groups.select(source_cols).toDF(
            "lang", "other_no", "other_share"
        )

        prob = col("share")
        other_prob = col("other_share")
        baseline = _divergence_term(col("unused_share"), other_prob)
        per_term = when(
            prob.isNotNull(), _divergence_term(prob, other_prob) - baseline
        ).when(col("group_no") < col("other_no"), baseline)
        repartitioned = histogram.repartition(
            shuffle_partitions(histogram), "group_no", "share"
        )
        return (
            lookup(repartitioned, other_sources, "lang")
            .filter(col("group_no") != col("other_no"))
            .select(*_PAIR, (col("n_alike") * per_term).alias("amount"))
        )

    def _corrections_for_shared_terms(self) -> DataFrame:
        """Return ``(group_no, other_no, amount)`` from FP-trees of sorted, distinct posting lists."""
        posting = struct("group_no", "share", "unused_share")
        return (
            self._shares.groupBy("term", "lang")
            .agg(sort_array(collect_list(posting)).alias("row"))
            .filter(size("row") > 1)
            .groupBy("row")
            .agg(F.count("*").alias("multiplicity"))
            .repartition(F.hash(F.slice("row", 1, _ITEMS_KEPT_TOGETHER)))
            .sortWithinPartitions("row")
            .mapInArrow(_sum_corrections, "group_no long, other_no long, amount long")
        )


def _divergence_term(prob: Column, other: Column) -> Column:
    return int_div((prob - other) * (prob - other), prob + other)


def _divergence_terms_np(probs: np.ndarray, other_probs: np.ndarray) -> np.ndarray:
    return (probs - other_probs) ** 2 // (probs + other_probs)


def _rank_by_divergence(rows: DataFrame, item_col: str) -> DataFrame:
    window = Window.partitionBy(*_GROUP).orderBy(desc("divergence"), item_col)
    return rows.select(
        *_GROUP, item_col, "divergence", row_number().over(window).alias("rank")
    )


def _compute_group_sizes(texts: DataFrame, counts: DataFrame) -> DataFrame:
    """Return each ``(lang, source)`` with an increasing id and its source and language totals."""
    source_totals = materialize(
        counts.unionByName(texts.select(*_GROUP), allowMissingColumns=True)
        .groupBy(*_GROUP)
        .agg(F.sum("count").alias("n_uses")),
        "source-sizes",
    )
    lang_totals = materialize(
        counts.groupBy("lang").agg(
            F.sum("count").alias("n_lang_uses"), count_distinct("term").alias("n_terms")
        ),
        "languages",
    )
    return (
        lookup(source_totals, lang_totals, "lang", "left")
        .fillna(0)
        .orderBy(*_GROUP)
        .withColumn("group_no", monotonically_increasing_id())
    )


def _sum_corrections(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Build an FP-tree per batch and sum its node-ancestor corrections by source pair."""
    for batch in batches:
        tree = PatternTree.of_rows(
            np.column_stack(
                [field.to_numpy() for field in batch["row"].flatten().flatten()]
            ),
            pc.list_value_length(batch["row"]).to_numpy(),
            batch["multiplicity"].to_numpy(),
        )
        group_no, probs, unseen_probs = np.ascontiguousarray(tree.item.T)
        groups, source_idx = np.unique(group_no, return_inverse=True)
        chunk_size = min(max(_PAIRS_AT_ONCE // len(groups), 1), len(groups))
        for start in range(0, len(groups), chunk_size):
            sums = np.zeros(chunk_size * len(groups), np.int64)
            nodes = np.flatnonzero(
                (start <= source_idx) & (source_idx < start + chunk_size)
            )
            for node, ancestor in tree.with_ancestors(nodes):
                node_prob = probs[node]
                node_unseen_prob = unseen_probs[node]
                correction = (
                    _divergence_terms_np(node_prob, probs[ancestor])
                    - _divergence_terms_np(node_prob, unseen_probs[ancestor])
                    - _divergence_terms_np(node_unseen_prob, probs[ancestor])
                    + _divergence_terms_np(node_unseen_prob, unseen_probs[ancestor])
                )
                pair_idx = (source_idx[node] - start) * len(groups) + source_idx[
                    ancestor
                ]
                np.add.at(sums, pair_idx, tree.multiplicity[node] * correction)
            left, right = np.divmod(pairs := np.flatnonzero(sums), len(groups))
            columns = [groups[start + left], groups[right], sums[pairs]]
            yield pa.record_batch(columns, [*_PAIR, "amount"])
