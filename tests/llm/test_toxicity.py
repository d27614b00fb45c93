"""Tests for weakly supervised toxicity scoring. Insults and fake slurs are synthetic test data."""

from __future__ import annotations

import math
import random
import re
import string
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from crosspaths.llm.toxicity.classifier import fit_classifier
from crosspaths.llm.toxicity.label_model import fit_label_model
from crosspaths.llm.toxicity.stems import TextFeatures, StemmedTexts
from crosspaths.llm.toxicity.training import score_toxicity, train_toxicity_model
from crosspaths.llm.toxicity.voters import (
    all_stems,
    build_labeling_functions,
    built_in_lexicons,
)
from tests.llm.corpora import (
    make_documents_df,
    enumerate_texts,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import make_df

ENGLISH = ["idiot", "Moron!", "“scum”"]
INVENTED = ["zhuqash", "zhuqel", "Zhuqix,"]


def make_corpus(n_texts, toxic_lexicons):
    """Yield rows: every fifth is toxic; otherwise every seventh has a benign lexicon match."""
    rng = random.Random(0)
    for i in range(n_texts):
        extra_words = (
            rng.choices(rng.choice(toxic_lexicons), k=3)
            if i % 5 == 0
            else ["vile"] * (i % 7 == 0)
        )
        yield i, " ".join([generate_text(40, i), *extra_words, generate_text(40, -i)])


def test_learns_toxic_terms_in_unknown_language_from_few_labels(cluster_like):
    rows = list(make_corpus(600, [ENGLISH, INVENTED]))
    labels = [(i, int(i % 5 == 0)) for i in range(150)] + [
        (None, 1),
        (151, None),
        (0, 0),
    ]
    model = train_toxicity_model(
        with_conflicting_columns(
            make_documents_df(cluster_like, rows[:400] + make_edge_case_rows())
        ),
        with_conflicting_columns(
            make_df(cluster_like, labels, "doc_id long, toxic int")
        ),
        texts_per_class=100,
    )
    toxic_suffix_row = (-5, generate_text(30_000, 1) + " idiot moron scum" * 200)

    held_out_rows = [*rows[400:], *make_edge_case_rows(), toxic_suffix_row]
    held_out_docs = with_conflicting_columns(
        make_documents_df(cluster_like, held_out_rows)
    )
    scores = score_toxicity(held_out_docs, model).collect()

    assert len(scores) == held_out_docs.count()
    assert {doc_id for doc_id, score in scores if score >= 0.5} == {
        -5,
        *range(400, 600, 5),
    }
    assert all(0 < score < 1 for _, score in scores)
    assert "zhuq" in all_stems(model.lexicons) and "vile " not in all_stems(
        model.lexicons
    )


def reference_score(text, classifier):
    """Compute the classifier's toxicity score word by word in pure Python."""
    cleaned_text = re.sub(f"[{re.escape(string.punctuation)}]", " ", text or "")
    words = [word.strip("“”") + " " for word in cleaned_text.lower().split()]
    counts = [
        sum(word.startswith(stem) for word in words) for stem in classifier.cues.stems
    ]
    counts += [
        len(re.findall(pattern, text or "")) for pattern in classifier.cues.patterns
    ]
    logit = classifier.bias + sum(
        presence_weight + strength_weight * min(100 * count / len(words), 1)
        for count, presence_weight, strength_weight in zip(
            counts,
            classifier.presence_weights,
            classifier.strength_weights,
            strict=True,
        )
        if count
    )
    return 1 / (1 + math.exp(-logit))


@pytest.fixture(scope="module")
def varied(spark):
    """Return a model trained on 18,000 texts (600 slurs, ten uses each) and the held-out 20%."""
    slurs = generate_text(600, "slurs", "aeiouyzxqjvwf").replace(".", "").split()
    rows = [
        (
            i,
            f"{generate_text(15, i)} {slurs[i // 30] if i % 3 == 0 else ''} {generate_text(15, -i)}",
        )
        for i in range(18_000)
    ]
    labels = (
        spark.range(18_000).filter("id % 5 > 0").selectExpr("id", "int(id % 3 = 0)")
    )
    return (
        train_toxicity_model(
            make_documents_df(spark, rows), labels.toDF("doc_id", "toxic")
        ),
        rows[::5],
    )


def test_vocabulary_scales_to_many_distinct_toxic_terms(spark, varied):
    model, held_out = varied

    scores = score_toxicity(make_documents_df(spark, held_out), model).collect()

    assert np.mean([score >= 0.5 for doc_id, score in scores if doc_id % 3 == 0]) > 0.98
    assert np.mean([score >= 0.5 for doc_id, score in scores if doc_id % 3]) < 0.01


def test_detects_explicit_threat_absent_from_training_data(varied):
    texts = pa.array(
        ["", "I will kill you. I hope you die. Go to hell.", "I will call you."]
    )

    empty_score, threat_score, benign_score = varied[0].classifier.scores(
        StemmedTexts(texts)
    )

    assert empty_score == benign_score < 0.5 < threat_score


def test_scores_match_reference_implementation(spark, varied):
    model, held_out = varied
    texts = [text for _, text in [*held_out[:30], *make_corpus(30, [ENGLISH])]]
    texts += [
        None,
        "",
        "!!!",
        "Shut up, you moron. SHUT UP!!",
        generate_text(900, 1) + " get lost, idiots",
    ]

    scores = dict(
        score_toxicity(
            make_documents_df(spark, enumerate_texts(texts)), model
        ).collect()
    )

    expected = [reference_score(text, model.classifier) for text in texts]
    assert scores == pytest.approx(dict(enumerate(expected)), rel=1e-9)


def test_sparse_fit_matches_dense_newton_solver():
    rng = np.random.default_rng(0)
    features = TextFeatures(["aaa", "bbb", "ccc ", "never"], ["ddd eee"])
    vocabulary = ["aaa", "bbbs", "ccc", "ddd eee", "plain"]
    word_probs = [0.003] * 4 + [0.988]
    texts = StemmedTexts(
        pa.array(map(" ".join, rng.choice(vocabulary, (300, 250), p=word_probs)))
    )
    hits = features.find(texts)
    in_lexicon = np.array([0, 1, 1, 1, 1], bool)
    strengths = np.zeros((301, 5))
    strengths[hits.text_no, hits.cue_no] = hits.strength
    labels = np.minimum(strengths @ [0.1, 1, 0.5, 0, 2], 1)

    classifier = fit_classifier(
        features, in_lexicon, hits, labels[:300], np.ones(300), penalty=0.1
    )

    dense = np.column_stack(
        [strengths > 0, strengths, strengths @ in_lexicon, np.ones(301)]
    )
    coefficients = np.zeros(12)
    for _ in range(30):
        probs = 1 / (1 + np.exp(-dense @ coefficients))
        hessian = (dense.T * probs * (1 - probs)) @ dense + 0.1 * np.eye(12)
        coefficients -= np.linalg.solve(
            hessian, dense.T @ (probs - labels) + 0.1 * coefficients
        )
    assert classifier.scores(texts) == pytest.approx(probs[:300], abs=1e-5)


def test_posteriors_match_normalized_product_of_firing_rates():
    rng = np.random.default_rng(1)
    vote_masks = np.arange(16)
    n_texts = rng.integers(1, 50, 16) * np.where(vote_masks % 4 % 3, 1, 100)

    model = fit_label_model(
        vote_masks, np.full(16, np.nan), n_texts, [True, True, True, False]
    )

    joint = np.ones((2, 16)) * [[1 - model.toxic_share], [model.toxic_share]]
    for toxic, mask, lf_index in product(range(2), range(16), range(4)):
        rate = model.rates[toxic, lf_index, mask >> model.parents[lf_index] & 1]
        joint[toxic, mask] *= rate if mask >> lf_index & 1 else 1 - rate
    assert joint.sum() == pytest.approx(1) and model.parents[1] == 0
    assert model.posterior(vote_masks) == pytest.approx(joint[1] / joint.sum(axis=0))


def test_built_in_labeling_functions_detect_toxicity_without_labels(spark):
    rows = [row for row in make_corpus(300, [ENGLISH]) if "vile" not in row[1]]
    docs = make_documents_df(spark, rows)

    scores = score_toxicity(docs, train_toxicity_model(docs)).collect()

    assert {doc_id for doc_id, score in scores if score >= 0.5} == set(range(0, 300, 5))


def test_clean_corpus_scores_as_non_toxic(spark):
    docs = make_documents_df(spark, enumerate_texts([generate_text(30, 1), None]))

    scores = score_toxicity(docs, train_toxicity_model(docs)).collect()

    assert all(row["score"] < 0.5 for row in scores)


def test_label_model_estimates_accuracies_and_correlations_without_labels():
    rng, n_texts = np.random.default_rng(0), 200_000
    toxic = rng.random(n_texts) < 0.2
    rates = [
        (0.02, 0.7),
        (0.05, 0.6),
        (0.01, 0.5),
        (0.1, 0.8),
        (0.03, 0.4),
        (0.2, 0.6),
        (0.7, 0.1),
    ]
    lf_votes = [
        rng.random(n_texts) < np.where(toxic, toxic_rate, clean_rate)
        for clean_rate, toxic_rate in rates
    ]
    lf_votes.append(lf_votes[5] ^ (rng.random(n_texts) < 0.01))
    lf_labels = [True] * 6 + [False, True]
    vote_masks = sum(votes.astype(np.int64) << i for i, votes in enumerate(lf_votes))
    unique_masks, counts = np.unique(vote_masks, return_counts=True)

    model = fit_label_model(
        unique_masks, np.full(len(unique_masks), np.nan), counts, lf_labels
    )

    true_accuracies = [
        np.mean(toxic[votes] == label) for votes, label in zip(lf_votes, lf_labels)
    ]
    assert model.accuracies == pytest.approx(true_accuracies, abs=0.03)
    assert model.toxic_share == pytest.approx(0.2, abs=0.02)
    assert model.correlations[5, 7] > 0.9 and abs(model.correlations[0, 1]) < 0.05
    assert np.mean((model.posterior(vote_masks) > 0.5) == toxic) > 0.95


@pytest.mark.parametrize(
    "text, expected",
    [
        ("You're such an IDIOT.", {"insults", "personal_attack", "dense_abuse"}),
        ("shut up, or I will hurt you", {"dismissal", "threat", "no_abuse"}),
        ("what a m0ron. GET OUT!!", {"masked_abuse", "shouting", "no_abuse"}),
        (
            "pathetic/«Loser»",
            {"contempt", "name_calling", "repeated_abuse", "dense_abuse"},
        ),
        ("Thank you for the scumbled painting.", {"courtesy", "no_abuse"}),
        ("", {"no_abuse"}),
    ],
)
def test_labeling_functions_fire_on_matching_text(text, expected):
    texts = StemmedTexts(pa.array([text]))

    assert {
        lf.name
        for lf in build_labeling_functions(built_in_lexicons())
        if lf.fires(texts)[0]
    } == expected
