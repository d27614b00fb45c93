"""Train a toxicity classifier with weak supervision and use it to score a corpus.

1. Labeling functions (LFs) based on built-in lexicons and patterns vote on every text. Additional
   lexicons are mined from any labeled texts, which extends coverage to other languages.
2. A generative label model estimates LF accuracies and correlations from the votes over the whole
   corpus, and assigns every text a posterior label.
3. A linear classifier is trained on those posterior labels. It learns separate weights for each
   stem and pattern, and adds stems that co-occur with those in the lexicons.

Stem lists have no size limit: every stem that the data supports is included. The approach follows
Ratner et al., "Snorkel" (2017).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, xxhash64

from crosspaths.llm.batches import map_blocks
from crosspaths.llm.columns import null_to_empty
from crosspaths.llm.toxicity.classifier import Classifier, fit_classifier
from crosspaths.llm.toxicity.label_model import LabelModel, fit_label_model
from crosspaths.llm.toxicity.mining import mine_stems
from crosspaths.llm.toxicity.samples import Sample
from crosspaths.llm.toxicity.stems import TextFeatures, StemmedTexts
from crosspaths.llm.toxicity.voters import (
    PATTERNS,
    LabelingFunction,
    all_stems,
    compute_vote_masks,
    build_labeling_functions,
    built_in_lexicons,
)
from crosspaths.sources.scratch import materialize, release

# Mined stems are split round-robin across several LFs, so each gets its own accuracy estimate.
_N_MINED_LEXICONS = 6


@dataclass(frozen=True)
class ToxicityModel:
    """The trained classifier, plus intermediate training artifacts for inspection."""

    lexicons: dict[str, list[str]]
    voters: list[LabelingFunction]
    label_model: LabelModel
    classifier: Classifier


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame | None = None,
    *,
    texts_per_class: int = 10_000,
    penalty: float = 0.1,
) -> ToxicityModel:
    """Train a toxicity model on ``docs(doc_id, text)`` and optional ``labels(doc_id, toxic)``.

    Lexicon mining and classifier training each use at most ``texts_per_class`` texts per class.
    This is the only size limit; the label model is fitted on the whole corpus.

    ``doc_id`` is used only as the join key for labels. Labels that are null or have a null id are
    ignored, and duplicate labels for an id resolve to the maximum. Null texts are treated as empty,
    long texts are not truncated, and other columns are ignored. Duplicate rows each count in the
    label model, but samples are deduplicated by text, using the mean label. Ties between mined
    stems are broken alphabetically. Without labels only the built-in LFs vote, and without texts
    the model scores everything as clean.
    """
    texts_df = _select_texts(docs)
    if labels is None:
        labels = texts_df.limit(0).select("doc_id", lit(0).alias("toxic"))
    known_labels_df = materialize(
        labels.filter(col("doc_id").isNotNull() & col("toxic").isNotNull())
        .groupBy(col("doc_id").cast("long").alias("doc_id"))
        .agg(F.max(col("toxic").cast("int") > 0).cast("double").alias("label")),
        "labels",
    )
    labeled_sample = Sample.draw(texts_df, known_labels_df, "doc_id", texts_per_class)
    lexicons = _drop_false_positive_terms(
        built_in_lexicons(), labeled_sample
    ) | _mine_lexicons(labeled_sample)

    lfs = build_labeling_functions(lexicons)
    hashed_df = texts_df.withColumn("text_hash", xxhash64("text"))
    votes_df = materialize(_apply_labeling_functions(hashed_df, lfs), "ballots")
    label_model, posteriors_df = _infer_posterior_labels(votes_df, known_labels_df, lfs)

    train_sample = Sample.draw(hashed_df, posteriors_df, "text_hash", texts_per_class)
    lexicon_stems = all_stems(lexicons)
    extra_stems = sorted(set(train_sample.telling_stems()) - set(lexicon_stems))
    features = TextFeatures(extra_stems + lexicon_stems, list(PATTERNS.values()))
    is_lf_feature = np.arange(len(features.stems) + len(features.patterns)) >= len(
        extra_stems
    )
    matches, soft_labels, weights, _ = train_sample.collect(features)
    classifier = fit_classifier(
        features, is_lf_feature, matches, soft_labels, weights, penalty
    )
    release(known_labels_df, labeled_sample.texts, votes_df, train_sample.texts)
    return ToxicityModel(lexicons, lfs, label_model, classifier)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and the toxicity probability ``score`` per row of ``docs(doc_id, text)``.

    The score depends only on the full text. Null and empty texts get the same score as a text with
    no feature matches. Duplicate rows and null ids are preserved, other columns are ignored, and
    empty input produces no rows.
    """
    classifier = model.classifier

    def score_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        scores = classifier.scores(StemmedTexts(batch["text"]))
        return pa.record_batch({"doc_id": batch["doc_id"], "score": scores})

    return map_blocks(_select_texts(docs), score_batch, "doc_id long, score double")


def _select_texts(docs: DataFrame) -> DataFrame:
    return docs.select(col("doc_id").cast("long"), null_to_empty("text").alias("text"))


def _drop_false_positive_terms(
    lexicons: dict[str, list[str]], sample: Sample
) -> dict[str, list[str]]:
    """Drop terms that occur mostly in clean texts, such as harmless words in another language."""
    stems = all_stems(lexicons)
    matches, labels, *_ = sample.collect(TextFeatures(stems))
    net_clean_counts = np.bincount(
        matches.cue_no, 1 - 2 * labels[matches.text_no], len(stems)
    )
    false_positives = {
        stem for stem, net_count in zip(stems, net_clean_counts) if net_count > 1
    }
    return {
        name: [stem for stem in lexicon if stem not in false_positives]
        for name, lexicon in lexicons.items()
    }


def _mine_lexicons(sample: Sample) -> dict[str, list[str]]:
    stems = mine_stems(sample)
    return {
        f"mined_{i + 1}": stems[i::_N_MINED_LEXICONS] for i in range(_N_MINED_LEXICONS)
    }


def _apply_labeling_functions(
    texts_df: DataFrame, lfs: list[LabelingFunction]
) -> DataFrame:
    def label_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        vote_masks = compute_vote_masks(StemmedTexts(batch["text"]), lfs)
        return batch.drop_columns("text").append_column("ballot", pa.array(vote_masks))

    return map_blocks(texts_df, label_batch, "doc_id long, text_hash long, ballot long")


def _infer_posterior_labels(
    votes_df: DataFrame, known_labels_df: DataFrame, lfs: list[LabelingFunction]
) -> tuple[LabelModel, DataFrame]:
    """Fit the label model and return it along with ``text_hash, label`` for every text.

    Known labels take precedence over posteriors. There are 19 LFs, so at most 2^19 distinct vote
    masks are collected and broadcast.
    """
    labeled_votes_df = votes_df.join(known_labels_df, "doc_id", "left")
    vote_counts = (
        labeled_votes_df.groupBy("ballot", "label")
        .count()
        .toArrow()
        .sort_by([("ballot", "ascending"), ("label", "ascending")])
    )
    vote_masks, labels, n_texts = (column.to_numpy() for column in vote_counts.columns)
    model = fit_label_model(vote_masks, labels, n_texts, [lf.toxic for lf in lfs])
    distinct_masks = np.unique(vote_masks)
    posterior_lookup_df = votes_df.sparkSession.createDataFrame(
        pa.table(
            {"ballot": distinct_masks, "posterior": model.posterior(distinct_masks)}
        )
    )
    return model, labeled_votes_df.join(
        broadcast(posterior_lookup_df), "ballot"
    ).select("text_hash", coalesce("label", "posterior").alias("label"))
