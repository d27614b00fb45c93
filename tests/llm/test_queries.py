"""Tests for the built-in corpus queries and the pipeline on sample and empty tables."""

from __future__ import annotations

import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from itertools import cycle

import duckdb
import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from crosspaths.llm import queries, stages
from crosspaths.sources.scratch import scratch_scope
from tests.llm.corpora import (
    make_documents_df,
    replace_random_words,
    make_edge_case_rows,
    reference_token_ids,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.llm.plain_pseudonyms import passes_luhn
from tests.llm.test_jaccard_join import brute_force_classes
from tests.llm.test_mixing import reference_capped_targets
from tests.llm.test_quality import reference_metrics
from tests.support import bag, physical_plan, recorded_plans

TABLES = ["documents", "embeddings", "labels", "pages"]

JVM_ONLY_QUERIES = [
    queries.url_verdicts,
    queries.quality_verdicts,
    queries.pseudonymized_documents,
    queries.mixed_usage,
]
ALL_QUERIES = [
    corpus_pipeline.run,
    queries.near_duplicate_classes,
    queries.nearest_embeddings,
    queries.toxicity_scores,
    queries.packed_pieces,
    queries.stored_tokens,
    queries.predicted_languages,
    queries.compressed_embeddings,
    queries.source_divergences,
    *JVM_ONLY_QUERIES,
]


def run_all(spark, data_dir):
    """Return each query's rows and plans, running the queries concurrently to use idle cores."""

    def run_query(query):
        with scratch_scope(spark), recorded_plans() as plans:
            result_df = query(spark, data_dir)
            return result_df.toArrow(), "\n".join([*plans, physical_plan(result_df)])

    with ThreadPoolExecutor(4) as pool:
        return dict(zip(ALL_QUERIES, pool.map(run_query, ALL_QUERIES)))


@pytest.fixture(scope="module")
def outcomes(spark, medium_sample):
    return run_all(spark, medium_sample)


@pytest.fixture(scope="module")
def result(outcomes, medium_sample):
    """Return a function that left-joins the documents and labels with a query's output."""
    docs = pd.read_parquet(f"{medium_sample}/documents.parquet")
    labels = pd.read_parquet(f"{medium_sample}/labels.parquet")
    labeled_docs = docs.merge(labels, how="left").sort_values("doc_id")
    return lambda query: labeled_docs.merge(outcomes[query][0].to_pandas(), how="left")


def arrow_to_rows(arrow_table):
    return [tuple(row.values()) for row in arrow_table.to_pylist()]


def run_reference_sql(sql, data_dir):
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.sql(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        return bag(connection.sql(sql).fetchall())


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4"))


def test_plans_avoid_cross_joins_and_jvm_only_queries_avoid_python(outcomes):
    for query, (_, plans) in outcomes.items():
        assert "CartesianProduct" not in plans and "NestedLoopJoin" not in plans
        if query in JVM_ONLY_QUERIES:
            assert not any(
                name in plans for name in ("Python", "Pandas", "Arrow", "ExistingRDD")
            )


def test_empty_tables_return_no_rows_with_same_columns(
    spark, outcomes, medium_sample, tmp_path
):
    for name in TABLES:
        filename = f"{name}.parquet"
        pq.write_table(
            pq.read_table(f"{medium_sample}/{filename}")[:0], tmp_path / filename
        )

    for query, (rows, _) in run_all(spark, str(tmp_path)).items():
        assert (len(rows), rows.column_names) == (0, outcomes[query][0].column_names)


def test_nearest_embeddings_match_reference_sql(outcomes, medium_sample):
    actual = arrow_to_rows(outcomes[queries.nearest_embeddings][0])

    assert bag(actual) == run_reference_sql(
        queries.NEAREST_EMBEDDINGS_SQL, medium_sample
    )


def test_url_verdicts_match_reference_sql(outcomes, medium_sample):
    actual = [
        (*row[:4], row[3] and row[4])
        for row in arrow_to_rows(outcomes[queries.url_verdicts][0])
    ]

    assert bag(actual) == run_reference_sql(queries.URL_RULE_MATCHES_SQL, medium_sample)


def test_quality_metrics_match_reference_and_verdicts_match_labels(result):
    rows = result(queries.quality_verdicts)
    counts = rows[
        ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    ]

    assert list(counts.itertuples(index=False)) == [
        reference_metrics(text) for text in rows.text
    ]
    assert not rows.kept[rows.base_failed].any()
    assert rows.kept[(rows.quality == 1) & ~rows.base_failed].mean() > 0.99
    assert rows.kept[rows.quality == 0].mean() < 0.02


def test_near_duplicate_classes_match_brute_force(result):
    rows = result(queries.near_duplicate_classes)
    actual = rows[["doc_id", "class_id", "class_size", "n_links"]].itertuples(
        index=False
    )

    assert bag(actual) == bag(brute_force_classes(list(zip(rows.doc_id, rows.text))))


def test_packed_and_stored_tokens_match_reference_tokenizer(result):
    stored = result(queries.stored_tokens)
    segments = result(queries.packed_pieces)
    ids_by_doc = {
        doc_id: reference_token_ids(text)
        for doc_id, text in zip(stored.doc_id, stored.text)
    }

    assert stored.ids_crc32.tolist() == [crc([*ids, 2]) for ids in ids_by_doc.values()]
    assert stored.n_tokens.tolist() == [len(ids) + 1 for ids in ids_by_doc.values()]
    assert stored.start.equals(stored.n_tokens.cumsum() - stored.n_tokens)
    assert segments.ids_crc32.tolist() == [
        crc([*ids_by_doc[row.doc_id], 1][row.start :][: row.length])
        for row in segments.itertuples()
    ]
    lengths = segments.groupby("sequence_id").length.sum()
    assert lengths.sum() == stored.n_tokens.sum()
    assert lengths.max() == 2_048 and lengths.mean() > 0.99 * 2_048


def test_detects_held_out_toxic_documents(result):
    rows = result(queries.toxicity_scores)
    held_out = rows[rows.held_out & rows.toxic.notna()]

    assert rows.held_out.tolist() == [
        zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in rows.doc_id
    ]
    assert held_out.predicted[held_out.toxic == 1].mean() > 0.8
    assert held_out.predicted[held_out.toxic == 0].mean() < 0.03


def test_identifies_language_of_held_out_documents(result):
    rows = result(queries.predicted_languages)

    assert rows.held_out.tolist() == [
        zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in rows.doc_id
    ]
    assert (rows.lang == rows.lang_pred)[rows.held_out].mean() > 0.99


def test_pseudonymization_replaces_all_pii_and_preserves_other_texts(
    outcomes, medium_sample
):
    before = (
        pd.read_parquet(f"{medium_sample}/documents.parquet").set_index("doc_id").text
    )
    after = (
        outcomes[queries.pseudonymized_documents][0]
        .to_pandas()
        .set_index("doc_id")
        .text
    )
    pattern = (
        r'[\w.]+@|\(\d{3}\) \d{3}-\d{4}|\b[1-9]\d{15}\b|\d+\.\d+\.\d+\.\d+|"\w{40}"'
    )
    candidates = before.str.findall(pattern)

    assert candidates.str.len().sum() > 50
    for doc_id, values in candidates.items():
        non_card_numbers = [
            value for value in values if value.isdigit() and not passes_luhn(value)
        ]
        assert [value for value in values if value in after[doc_id]] == non_card_numbers
        assert (after[doc_id] == before[doc_id]) == (values == non_card_numbers)


def test_packed_and_stored_ids_preserve_special_tokens(spark, tmp_path):
    rows = [(1, "before <|endoftext|> after"), (2, "next")]
    make_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    ids = [19_052, 220, 50_256, 706]

    packed = queries.packed_pieces(spark, str(tmp_path)).where("doc_id = 1").first()
    stored = queries.stored_tokens(spark, str(tmp_path)).orderBy("doc_id").collect()

    assert packed["ids_crc32"] == zlib.crc32(np.array([*ids, 1], "<u4"))
    assert stored[0]["ids_crc32"] == zlib.crc32(np.array([*ids, 2], "<u4"))
    assert (packed["doc_tokens"], stored[1]["start"]) == (5, 5)


def test_default_mix_meets_source_targets(result):
    rows = result(queries.mixed_usage)
    sources = rows.groupby("source").agg(
        {"size": "sum", "taken": "sum", "target": "max"}
    )
    weights = [weight for weight, _ in zip(cycle((3, 1, 2)), sources.index)]

    assert np.allclose(
        sources.target, reference_capped_targets(sources["size"], weights), rtol=1e-14
    )
    assert sources.target.sum() == pytest.approx(1.5 * rows["size"].sum())
    assert (sources.taken - sources.target).abs().max() <= 0.5
    assert (rows.taken <= 2 * rows["size"]).all()


def test_pipeline_applies_every_stage_to_edge_case_rows(spark, tmp_path):
    # The card number is synthetic test data.
    pii_text = generate_text(200, "private") + " 4111111111111111"
    rows = [(i, generate_text(100 + i, i), None, "abc"[i % 3]) for i in range(60)]
    rows += [
        (100, pii_text, None, "a"),
        (101, pii_text),
        (102, replace_random_words(pii_text, 1, 1)),
    ]
    rows += [(103, generate_text(99, 103).upper()), *make_edge_case_rows()]
    docs = with_conflicting_columns(make_documents_df(spark, rows))

    packed = stages.run_stages(
        corpus_pipeline.STAGES, docs, "", str(tmp_path)
    ).collect()

    stage_dirs = sorted(tmp_path.glob("[1-4]-*"))
    filtered, deduped, masked, mixed = (
        pq.read_table(path).to_pylist() for path in stage_dirs
    )
    retained_ids = [*range(60), 100, 9_003, 9_004, 9_005, 9_005, None]
    assert all(
        list(stage[0]) == docs.columns for stage in (filtered, deduped, masked, mixed)
    )
    assert Counter(row["doc_id"] for row in filtered) == Counter(
        [*retained_ids, 101, 102, 9_004]
    )
    assert Counter(row["doc_id"] for row in deduped) == Counter(retained_ids)
    assert {row["text"] for row in deduped} - {row["text"] for row in masked} == {
        pii_text
    }
    n_words = [
        sum(len(split_words(row["text"])) for row in stage) for stage in (masked, mixed)
    ]
    assert n_words[1] == pytest.approx(1.5 * n_words[0], abs=2)
    assert all(row["n_chars"] == len(row["text"]) for row in mixed)
    packed_ids = np.frombuffer(b"".join(row["ids"] for row in packed), "<u4")
    assert Counter(packed_ids.tolist()) == Counter(
        token
        for row in mixed
        for token in [*reference_token_ids(row["text"]), stages.PACKED_END_ID]
    )


def test_each_stage_handles_edge_case_rows_in_isolation(spark):
    docs = with_conflicting_columns(
        make_documents_df(spark, make_edge_case_rows())
    ).selectExpr("*", "map(1, 2) AS tags")
    non_blank_ids = [9_003, 9_004, 9_004, 9_005, 9_005, None]
    input_id_counts = Counter([9_000, 9_001, 9_002, *non_blank_ids])

    def run_stage(named_stage):
        with scratch_scope(spark):
            return named_stage[1](spark, docs, "").collect()

    with ThreadPoolExecutor() as pool:
        filtered, deduped, masked, mixed, packed = pool.map(
            run_stage, corpus_pipeline.STAGES
        )

    assert all(
        rows[0].__fields__ == docs.columns
        for rows in (filtered, deduped, masked, mixed)
    )
    assert Counter(row["doc_id"] for row in filtered) == Counter(non_blank_ids)
    assert Counter(row["doc_id"] for row in deduped) == input_id_counts - Counter(
        [9_004]
    )
    assert Counter(row[:2] for row in masked) == Counter(make_edge_case_rows())
    assert {row["doc_id"] for row in mixed} == set(non_blank_ids)
    packed_doc_ids = (
        seg["doc_id"] for row in packed for seg in row["segments"] if seg["start"] == 0
    )
    assert Counter(packed_doc_ids) == input_id_counts


def test_persisting_corpus_requires_secret(spark, small_sample, tmp_path):
    with pytest.raises(ValueError, match=stages.SECRET_CONFIG_KEY):
        corpus_pipeline.run(spark, small_sample, str(tmp_path))

    assert not any(tmp_path.iterdir())
