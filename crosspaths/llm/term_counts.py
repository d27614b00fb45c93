"""Term frequencies by language and source.

A term is a run of ASCII letters and non-ASCII characters, with A to Z lowercased.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from crosspaths.llm.batches import (
    Batches,
    EncodedWords,
    to_binary_array,
    iter_blocks,
    flatten_values,
    prepare_workers,
)

_KEY = ["lang", "source", "term"]

# A task buffers this many rows of partial counts before merging and flushing them.
_COUNTS_IN_MEMORY = 1 << 20

_ASCII_AS_READ = "".join(
    char.lower() if char.isalpha() else " " for char in map(chr, range(128))
)
_BYTE_AS_READ = np.frombuffer(
    _ASCII_AS_READ.encode() + bytes(range(128, 256)), np.uint8
)


def count_terms(texts: DataFrame, min_docs: int) -> DataFrame:
    """Return ``(lang, source, term, count, lang_count)`` for non-null ``texts(lang, source, text)``.

    Includes only terms that appear in at least ``min_docs`` texts of the language, and only for the
    sources that use them. Counts are pre-aggregated map-side before a single shuffle by term, so
    neither a large source nor a common word creates a hot key.
    """
    prepare_workers(texts.sparkSession)
    schema = "lang string, source string, term string, count long, n_docs long"
    term_window = Window.partitionBy("term", "lang")
    return (
        texts.mapInArrow(_count_terms_in_partition, schema)
        .repartition("term", "lang")
        .groupBy(_KEY)
        .agg(F.sum("count").alias("count"), F.sum("n_docs").alias("n_docs"))
        .withColumn("lang_count", F.sum("count").over(term_window))
        .withColumn("n_docs", F.sum("n_docs").over(term_window))
        .filter(col("n_docs") >= min_docs)
        .drop("n_docs")
    )


def _count_terms_in_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
    buffer = []
    for block in iter_blocks(batches):
        buffer.append(_count_terms_in_block(block))
        if sum(map(len, buffer)) >= _COUNTS_IN_MEMORY:
            yield from _combined(buffer)
            buffer = []
    if buffer:
        yield from _combined(buffer)


def _count_terms_in_block(block: pa.RecordBatch) -> pa.Table:
    text_bytes, offsets = flatten_values(block["text"])
    terms = EncodedWords.of(
        to_binary_array(_BYTE_AS_READ[text_bytes], offsets).view(pa.string())
    )
    n_terms = max(len(terms.vocabulary), 1)
    doc_term_keys, counts = np.unique(
        terms.text_numbers() * n_terms + terms.codes, return_counts=True
    )
    doc_idx, term_idx = np.divmod(doc_term_keys, n_terms)

    lang_idx, source_idx = (
        block[name].dictionary_encode().indices.to_numpy() for name in _KEY[:2]
    )
    _, first_rows, group_idx = np.unique(
        lang_idx.astype(np.int64) * len(block) + source_idx,
        return_index=True,
        return_inverse=True,
    )
    agg_keys, key_idx = np.unique(
        term_idx * len(first_rows) + group_idx[doc_idx], return_inverse=True
    )
    term_idx, group_idx = np.divmod(agg_keys, len(first_rows))
    return pa.table(
        {
            "lang": block["lang"].take(first_rows[group_idx]),
            "source": block["source"].take(first_rows[group_idx]),
            "term": terms.vocabulary.take(term_idx),
            "count": np.bincount(key_idx, counts).astype(np.int64),
            "n_docs": np.bincount(key_idx),
        }
    )


def _combined(counts: list[pa.Table]) -> list[pa.RecordBatch]:
    grouped = pa.concat_tables(counts).group_by(_KEY, use_threads=False)
    sums = grouped.aggregate([("count", "sum"), ("n_docs", "sum")])
    renamed = sums.select([*_KEY, "count_sum", "n_docs_sum"]).rename_columns(
        counts[0].column_names
    )
    return renamed.to_batches(max_chunksize=1 << 16)
