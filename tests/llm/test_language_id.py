"""Test language identification against a reference naive Bayes classifier and held-out texts."""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest

from crosspaths.llm.language_id import (
    NgramFeatures,
    identify_languages,
    train_language_model,
)
from tests.llm.corpora import (
    make_documents_df,
    enumerate_texts,
    generate_text,
    with_conflicting_columns,
)
from tests.support import bag

# Alphabets for three synthetic languages; the first two are similar.
LETTERS = {"aa": "aaeiobdgk", "bb": "aeiiobdkk", "cy": "аеиобдгк"}


def make_labelled_rows(n_per_language):
    seeds = [(lang, i) for lang in LETTERS for i in range(n_per_language)]
    texts = [(generate_text(30, (lang, i), LETTERS[lang]), lang) for lang, i in seeds]
    return [(doc_id, *row) for doc_id, row in enumerate(texts)]


def ngrams(text):
    padded_words = [f" {word} " for word in re.findall(r"[^\W\d_]+", text.lower())]
    grams = (
        w[i : i + n]
        for w in padded_words
        for n in (1, 2, 3)
        for i in range(len(w) - n + 1)
    )
    return [gram for gram in grams if gram != " "]


def test_posteriors_match_reference_naive_bayes(spark):
    rows = make_labelled_rows(3)[1:]
    counts = {lang: Counter() for lang in LETTERS}
    for _, text, lang in rows:
        counts[lang].update(ngrams(text))
    vocabulary = set().union(*counts.values())

    def log_joint(text, lang):
        total = counts[lang].total() + 0.5 * len(vocabulary)
        prior = sum(label == lang for _, _, label in rows) / len(rows)
        likelihoods = (
            (counts[lang][gram] + 0.5) / total
            for gram in ngrams(text)
            if gram in vocabulary
        )
        return math.log(prior) + sum(map(math.log, likelihoods))

    texts = ["a", "Ki", "do--be, 7o!", "Бо", "zzz", "ob ed"]
    model = train_language_model(
        make_documents_df(spark, rows), NgramFeatures(3, 22), smoothing=0.5
    )
    predictions = (
        identify_languages(make_documents_df(spark, enumerate_texts(texts)), model)
        .orderBy("doc_id")
        .collect()
    )

    for text, row in zip(texts, predictions, strict=True):
        joint = {lang: math.exp(log_joint(text, lang)) for lang in LETTERS}
        assert row["lang_pred"] == max(joint, key=joint.get)
        assert row["score"] == pytest.approx(
            max(joint.values()) / sum(joint.values()), abs=0.01
        )


def test_classifies_held_out_and_edge_case_texts(spark):
    invalid_rows = [
        (None, None, "aa"),
        (1, "123", "digits"),
        (2, generate_text(50, 1, "xyz"), None),
    ]
    model = train_language_model(
        with_conflicting_columns(
            make_documents_df(spark, make_labelled_rows(40) + invalid_rows)
        )
    )
    mixed_language_text = (
        generate_text(20_000, 1, LETTERS["aa"])
        + " "
        + generate_text(60_000, 1, LETTERS["bb"])
    )
    expected = [
        *(
            (i, generate_text(60, i, LETTERS[lang]), lang)
            for i, lang in enumerate([*LETTERS] * 20)
        ),
        *((None, text, "und") for text in (None, "", " 12 + 3 !", "\u0301")),
        *[(7, mixed_language_text, "bb")] * 2,
    ]

    predictions = identify_languages(
        with_conflicting_columns(make_documents_df(spark, expected)), model
    ).collect()

    assert model.languages == list(LETTERS)
    assert bag(row[:2] for row in predictions) == bag(
        (doc_id, lang) for doc_id, _, lang in expected
    )
    assert all(
        (row["score"] == 0) == (row["lang_pred"] == "und") for row in predictions
    )


def test_ties_break_alphabetically_and_empty_model_predicts_undetermined(spark):
    docs = make_documents_df(spark, [(1, "same text", "yy"), (2, "same text", "xx")])

    tied_df = identify_languages(docs, train_language_model(docs))
    untrained_df = identify_languages(docs, train_language_model(docs.limit(0)))

    assert bag(tied_df) == bag([(1, "xx", 0.5), (2, "xx", 0.5)])
    assert bag(untrained_df) == bag([(1, "und", 0.0), (2, "und", 0.0)])


def test_rejects_model_too_large_to_broadcast(spark):
    with pytest.raises(ValueError, match="languages"):
        train_language_model(
            make_documents_df(spark, make_labelled_rows(1)), NgramFeatures(bits=25)
        )
