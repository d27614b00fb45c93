"""Queries that run each corpus operator with production settings on a folder of Parquet tables."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    format_string,
    inline,
    length,
    lit,
    lower,
    sha2,
    size,
    substr,
    transform,
)

from crosspaths.llm import quality, stages
from crosspaths.llm import text_measures as measures
from crosspaths.llm.chats import format_conversations, read_conversations
from crosspaths.llm.jaccard_join import JaccardJoin
from crosspaths.llm.language_id import identify_languages, train_language_model
from crosspaths.llm.pseudonyms import pseudonymize
from crosspaths.llm.source_audit import SourceAudit
from crosspaths.llm.token_files import read_token_files, write_token_files
from crosspaths.llm.toxicity.training import score_toxicity, train_toxicity_model
from crosspaths.llm.url_filter import ALLOW, BLOCK, filter_urls, create_rule_table
from crosspaths.llm.vector_codes import encode_vectors, train_codebooks
from crosspaths.llm.vector_search import quantize, top_inner_products
from crosspaths.operators.joins import lookup
from crosspaths.sources.scratch import materialize, new_scratch_path

STORED_END_ID = 2

URL_RULES = (
    (BLOCK, "net", "/"),
    (ALLOW, "example.net", "/en/"),
    (BLOCK, "example.com", "/de/"),
    (ALLOW, "org", "/fr/"),
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table at ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 neighbours by integer inner product for every 20th embedding."""
    vectors = read_table(spark, folder, "embeddings").select(
        "vec_id", quantize("embedding", 64).alias("vector")
    )
    return top_inner_products(vectors.filter(col("vec_id") % 20 == 0), vectors, k=20)


NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 20 = 0
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
       vec_id, score
FROM scored QUALIFY rank <= 20
"""


def url_verdicts(
    spark: SparkSession, folder: str, redirects: DataFrame | None = None
) -> DataFrame:
    """Return each page's allow/block verdict, based on its matching rule and any blocked alias."""
    pages = read_table(spark, folder, "pages")
    return filter_urls(pages, create_rule_table(spark, URL_RULES), redirects).select(
        "page_id", "host", "path", "rule", "verdict", "blocked_alias"
    )


URL_RULE_MATCHES_SQL = f"""
WITH parts AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
), rules(verdict, rule_host, rule_path) AS (VALUES {", ".join(map(repr, URL_RULES))})
SELECT page_id, host, path,
       arg_max(rule_host || rule_path, length(rule_host || rule_path)) AS rule,
       arg_max(verdict, length(rule_host || rule_path)) AS verdict
FROM parts LEFT JOIN rules
  ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
GROUP BY page_id, host, path
"""


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's basic counts, whether it fails on those alone, and its kept flag."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    report_measures = [
        measures.n_words,
        measures.word_chars,
        measures.n_symbols,
        measures.n_dup_lines,
        measures.n_repeat_words,
    ]
    n_words = col("n_words")
    n_repeat_words = col("n_repeat_words")
    return quality.evaluate_quality(
        docs, quality.tune_cascade(docs), report_measures
    ).select(
        "doc_id",
        *(measure.__name__ for measure in report_measures),
        ((n_words < 20) | (100 * n_repeat_words > 30 * n_words)).alias("base_failed"),
        "kept",
    )


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's cluster of exact and near duplicates, and similar-document count."""
    return JaccardJoin(read_table(spark, folder, "documents")).classes()


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document piece's position in the packed sequences and its token checksum."""
    sequences = stages.pack_sequences(
        spark, read_table(spark, folder, "documents"), folder
    )
    first_byte = (4 * col("offset") + 1).cast("int")
    n_bytes = (4 * col("length")).cast("int")
    return sequences.select("sequence_id", "ids", inline("segments")).select(
        "doc_id",
        "start",
        "length",
        crc32(substr("ids", first_byte, n_bytes)).alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's toxicity probability, holding out 20% of labels from training."""
    docs = read_table(spark, folder, "documents")
    held_out = _is_in_fold(0, of=5)
    model = train_toxicity_model(
        docs, read_table(spark, folder, "labels").filter(~held_out)
    )
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
    )


def pseudonymized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's pseudonymized text and its list of PII replacements."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return pseudonymize(
        docs, stages.get_pseudonym_secret(spark), findings="findings"
    ).select(
        "doc_id", "text", size("findings").cast("long").alias("n_replaced"), "findings"
    )


def mixed_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words the default data mix uses from each document."""
    usage = stages.build_default_mix(read_table(spark, folder, "documents")).usage()
    return usage.select("doc_id", "size", "source_size", "target", "taken", "source")


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Round-trip documents through token files and return their offsets, lengths and checksums."""
    docs = read_table(spark, folder, "documents")
    path = new_scratch_path(spark, "token-files")
    write_token_files(docs, stages.load_default_tokenizer(spark), STORED_END_ID, path)
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding out 25% of documents from training."""
    docs = read_table(spark, folder, "documents")
    held_out = _is_in_fold(2, of=4)
    model = train_language_model(docs.filter(~held_out))
    return identify_languages(docs, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def compressed_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return 8-byte embedding codes, errors per embedding and label, and the codebook digest."""
    vectors = read_table(spark, folder, "embeddings").select(
        "vec_id", "label", quantize("embedding", 4_096).alias("vector")
    )
    codebooks = train_codebooks(vectors, n_parts=8, n_entries=16, n_rounds=6)
    codes = materialize(encode_vectors(vectors, codebooks), "codes")
    label_errors = codes.groupBy("label").agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(
        ",".join(map(str, codebooks.entries.flat)).encode()
    ).hexdigest()
    return lookup(codes, materialize(label_errors, "label-errors"), "label").select(
        "vec_id",
        lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        lit(digest).alias("codebooks_sha256"),
    )


def source_divergences(spark: SparkSession, folder: str) -> DataFrame:
    """Return pairwise divergences and the top 10 distinctive terms per language and source."""
    audit = SourceAudit(
        read_table(spark, folder, "documents"), min_docs=10, smoothing=2
    )
    pairs, terms = (
        df.toDF("lang", "source", "item", "value", "rank").withColumn("part", lit(part))
        for part, df in (
            ("pair", audit.pair_divergences()),
            ("term", audit.telling_terms(10)),
        )
    )
    return pairs.union(terms).select("lang", "source", "part", "item", "value", "rank")


SOURCE_DIVERGENCES_SQL = r"""
WITH docs AS (
    SELECT row_number() OVER () AS doc_no, coalesce(lang, '') AS lang,
           coalesce(source, '') AS source,
           translate(coalesce(text, ''),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), uses AS (
    SELECT doc_no, lang, source,
           unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM docs
), kept AS (SELECT lang, term FROM uses GROUP BY ALL HAVING count(DISTINCT doc_no) >= 10
), sources AS (SELECT DISTINCT lang, source FROM docs
), counts AS (
    SELECT lang, source, term, count(doc_no)::HUGEINT AS n
    FROM sources JOIN kept USING (lang) LEFT JOIN uses USING (lang, source, term) GROUP BY ALL
), shares AS (
    SELECT *, 1 + 1000000000 * (n + 2) // sum(n + 2) OVER (PARTITION BY lang, source) AS p
    FROM counts
), usual AS (
    SELECT lang, term,
           1 + 1000000000 * (sum(n) + 2) // sum(sum(n) + 2) OVER (PARTITION BY lang) AS q
    FROM counts GROUP BY lang, term
), sums AS (
    SELECT lang, a.source, b.source AS item, sum((a.p - b.p) * (a.p - b.p) // (a.p + b.p)) AS value
    FROM shares a JOIN shares b USING (lang, term) GROUP BY ALL
), findings AS (
    SELECT lang, source, 'pair' AS part, item, coalesce(value, 0) AS value
    FROM sources JOIN (SELECT lang, source AS item FROM sources) USING (lang)
    LEFT JOIN sums USING (lang, source, item) WHERE source <> item
    UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // (p + q)
    FROM shares JOIN usual USING (lang, term) WHERE n > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
       (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INT AS rank
FROM findings QUALIFY part = 'pair' OR rank <= 10
"""


def compute_conversation_digests(turns: DataFrame) -> DataFrame:
    """Round-trip conversations through formatted sequences and return their lengths and digests."""
    tokenizer = stages.load_default_tokenizer(turns.sparkSession)
    decoded_df = read_conversations(format_conversations(turns, tokenizer), tokenizer)
    lines = transform(
        "turns", lambda turn: format_string("%s\n%s\n", turn.role, turn.text)
    )
    return decoded_df.select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("loss_text").cast("long").alias("loss_chars"),
        sha2("loss_text", 256).alias("loss_sha256"),
        length("formatted").cast("long").alias("formatted_chars"),
    )


def _is_in_fold(fold: int, *, of: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
