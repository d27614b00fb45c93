"""Language identification by multinomial naive Bayes over hashed character n-grams.

Training counts the n-grams in every labelled text. The model is a log-probability matrix with one
row per language and one column per hash bucket, so its size is independent of corpus size and it
can be broadcast. N-grams never extend past a word's boundary markers, so a batch is scored with two
sparse matrix products: distinct words by buckets, then texts by words.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from crosspaths.llm.batches import EncodedWords, map_blocks
from crosspaths.llm.columns import null_to_empty

UNDETERMINED = "und"
MAX_MODEL_CELLS = 1 << 26

# Quantization step for log-probabilities, so that their sums are exact in any order.
_LOG_UNIT = 1 / 512
_CHARS_PER_CHUNK = 1 << 18

# An odd multiplier near 2^64 divided by the golden ratio, as in Fibonacci hashing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class NgramFeatures:
    """N-grams of 1 to ``max_order`` lowercased letters, hashed into ``2 ** bits`` buckets."""

    max_order: int = 4
    bits: int = 18

    def entries(self, words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the sparse word-by-bucket matrix in chunks of (word indices, bucket indices)."""
        if not len(words):
            return
        padded_text = " " + " ".join(words.to_pylist()) + " " * self.max_order
        letters = _build_letter_table()[
            np.frombuffer(padded_text.encode("utf-32-le"), "<u4")
        ]
        lengths = pc.utf8_length(words).to_numpy()
        all_word_ids = np.repeat(np.arange(len(words), dtype=np.int32), lengths + 1)
        for start in range(0, len(all_word_ids), _CHARS_PER_CHUNK):
            word_ids = all_word_ids[start : start + _CHARS_PER_CHUNK]
            hashes = np.full(len(word_ids), _HASH_MULTIPLIER)
            within_word = np.ones(len(word_ids), bool)
            has_letter = np.zeros(len(word_ids), bool)
            for shift in range(self.max_order):
                last_chars = letters[start + shift :][: len(word_ids)]
                hashes = (hashes + last_chars) * _HASH_MULTIPLIER
                has_letter |= last_chars != 0
                mask = within_word & has_letter
                yield word_ids[mask], (
                    hashes[mask] >> np.uint64(64 - self.bits)
                ).astype(np.intp)
                if shift:
                    within_word &= last_chars != 0


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: sorted language labels with quantized log-priors and log-probabilities."""

    features: NgramFeatures
    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    def predict(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return each text's most likely language and its posterior. Texts must be non-null."""
        if not self.languages:
            return pa.repeat(UNDETERMINED, len(texts)), np.zeros(len(texts))
        words = EncodedWords.of(texts)
        word_scores = np.zeros((len(self.languages), len(words.vocabulary)))
        for word_ids, buckets in self.features.entries(words.vocabulary):
            for scores, row in zip(word_scores, self.log_probabilities):
                scores += np.bincount(word_ids, row.take(buckets), len(scores))
        text_ids = words.text_numbers()
        sums = [
            np.bincount(text_ids, row[words.codes], len(texts)) for row in word_scores
        ]
        text_scores = np.stack(sums)
        log_joint = (text_scores + self.log_priors[:, None]) * _LOG_UNIT

        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        label_ids = np.where(has_letter, log_joint.argmax(axis=0), len(self.languages))
        posterior = 1 / np.exp(log_joint - log_joint.max(axis=0)).sum(axis=0)
        return (
            pa.array([*self.languages, UNDETERMINED]).take(label_ids),
            posterior * has_letter,
        )


def train_language_model(
    docs: DataFrame, features: NgramFeatures = NgramFeatures(), smoothing: float = 0.1
) -> LanguageModel:
    """Train a model on the full text of each row in ``docs(text, lang)`` with a non-null ``lang``.

    Texts without letters are ignored, and duplicate rows are counted each time. With no usable
    training data, the model has no languages. Raises ``ValueError`` if the model would exceed
    ``MAX_MODEL_CELLS``.
    """
    labelled = docs.filter(col("lang").isNotNull()).select(
        col("lang").cast("string"), null_to_empty("text").alias("text")
    )
    max_languages = MAX_MODEL_CELLS >> features.bits
    n_buckets = 1 << features.bits
    label_rows = labelled.select("lang").distinct().limit(max_languages + 1).collect()
    if len(label_rows) > max_languages:
        raise ValueError(f"more than {max_languages} languages; use fewer hash bits")
    labels = sorted(row["lang"] for row in label_rows)

    def count_ngrams(batch: pa.RecordBatch) -> pa.RecordBatch:
        """Return the batch's nonzero count matrix cells. The last column holds document counts."""
        cells, values = [], []
        for label in batch["lang"].unique().to_pylist():
            texts = batch["text"].filter(pc.equal(batch["lang"], label))
            words = EncodedWords.of(texts)
            row = np.zeros(n_buckets + 1)
            word_counts = np.bincount(words.codes).astype(float)
            for word_ids, buckets in features.entries(words.vocabulary):
                row += np.bincount(buckets, word_counts[word_ids], len(row))
            row[-1] = pc.match_substring_regex(texts, r"\pL").true_count
            cells.append(np.flatnonzero(row) + labels.index(label) * len(row))
            values.append(row[row > 0].astype(np.int64))
        return pa.record_batch(
            {"cell": np.concatenate(cells), "count": np.concatenate(values)}
        )

    totals = (
        map_blocks(labelled, count_ngrams, "cell long, count long")
        .groupBy("cell")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    counts = np.zeros((len(labels), n_buckets + 1))
    counts.flat[totals["cell"].to_numpy()] = totals["count"].to_numpy()
    nonempty_rows = np.flatnonzero(counts[:, -1])
    n_texts = counts[nonempty_rows, -1]
    ngram_counts = counts[nonempty_rows, :-1]

    # Skip buckets unseen in every language: smoothing them would favour the rarest language.
    is_seen = ngram_counts.any(axis=0)
    log_probabilities = np.zeros(ngram_counts.shape, np.int16)
    log_probabilities[:, is_seen] = _quantize_log_probs(
        ngram_counts[:, is_seen] + smoothing
    )
    languages = [labels[i] for i in nonempty_rows]
    return LanguageModel(
        features, languages, _quantize_log_probs(n_texts), log_probabilities
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of each row in ``docs(doc_id, text)``.

    Returns ``doc_id``, ``lang_pred`` and the posterior probability as ``score``. Texts are never
    truncated. Null texts and texts without letters get ``und`` with score 0, as do all texts if the
    model has no languages. Ties go to the language that sorts first. Duplicate rows and null ids
    are preserved, other columns are ignored, and empty input produces no rows.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def predict_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.record_batch(
            [batch["doc_id"], *broadcast_model.value.predict(batch["text"])],
            ["doc_id", "lang_pred", "score"],
        )

    texts = docs.select(col("doc_id").cast("long"), null_to_empty("text").alias("text"))
    return map_blocks(
        texts, predict_batch, "doc_id long, lang_pred string, score double"
    )


def _quantize_log_probs(counts: np.ndarray) -> np.ndarray:
    scaled_log_probs = np.log(counts / counts.sum(axis=-1, keepdims=True)) / _LOG_UNIT
    return np.rint(scaled_log_probs).clip(np.iinfo(np.int16).min).astype(np.int16)


@cache
def _build_letter_table() -> np.ndarray:
    """Build a code point lookup table: lowercase for letters and combining marks, otherwise 0."""
    characters = map(chr, range(sys.maxunicode + 1))
    lowercased = (
        ord(c.lower()[0]) if unicodedata.category(c)[0] in "LM" else 0
        for c in characters
    )
    return np.fromiter(lowercased, np.uint32)
