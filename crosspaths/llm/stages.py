"""Pipeline stages that turn raw documents into training sequences, with production settings.

A stage takes the session, the previous stage's documents and the table directory. Every stage
processes texts of any length without truncation, accepts nulls in any column, and returns empty
output for empty input. All stages except packing preserve the input columns, whatever their names.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, get, length, lit

from crosspaths.llm.jaccard_join import JaccardJoin
from crosspaths.llm.mixing import MixResult, mix_sources
from crosspaths.llm.packing import pack_examples
from crosspaths.llm.pseudonyms import pseudonymize
from crosspaths.llm.quality import filter_by_quality, tune_cascade
from crosspaths.llm.tokenizing import SharedTokenizer, get_tokenizer_path
from crosspaths.sources import filesystem
from crosspaths.sources.scratch import scratch_scope

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

SECRET_CONFIG_KEY = "spark.crosspaths.pseudonymSecret"
TOKENIZER_NAME = "byte_bpe_50k.json"
PACKED_END_ID = 1

logger = logging.getLogger(__name__)


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Return the rows that pass every quality rule, unchanged. Null and empty texts are dropped.

    Rows are evaluated independently, so duplicates are either all kept or all dropped.
    """
    return filter_by_quality(docs, tune_cascade(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, folder: str
) -> DataFrame:
    """Keep the row with the smallest id in each cluster of exact and near duplicates, unchanged.

    Identical rows are deduplicated. Null and empty texts never count as duplicates and are kept.
    """
    return JaccardJoin(docs).one_per_class()


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, folder: str
) -> DataFrame:
    """Replace PII in the text with pseudonyms, keeping every row. Null and empty texts are unchanged.

    When valid matches overlap, the one less likely to be a false positive is replaced, with ties
    broken by earliest position. Duplicate rows get the same pseudonyms.
    """
    return _refresh_char_count(pseudonymize(docs, get_pseudonym_secret(spark)))


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Resample documents to the mix weights, returning the selected excerpts for each occurrence.

    Repeated documents keep their ``doc_id``. Null and empty texts have no words and are dropped.
    """
    return _refresh_char_count(build_default_mix(docs).excerpts())


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack all rows, including duplicates, into sequences. A null or empty text is one EOS token."""
    return pack_examples(docs, load_default_tokenizer(spark), PACKED_END_ID)


def run_stages(
    stages: Sequence[tuple[str, Stage]], docs: DataFrame, folder: str, output_dir: str
) -> DataFrame:
    """Run the stages in order, writing each result under ``output_dir`` and reading it back.

    A stage's directory is published only once complete. Raises an error if it already exists.
    """
    spark = docs.sparkSession
    for stage_no, (name, stage) in enumerate(stages, start=1):
        path = f"{output_dir}/{stage_no}-{name}"
        with scratch_scope(spark), filesystem.published(spark, path) as staging_dir:
            stage(spark, docs, folder).write.parquet(staging_dir)
        docs = spark.read.parquet(path)
    return docs


def build_default_mix(docs: DataFrame) -> MixResult:
    """Build a mix of 1.5x the corpus, with source weights cycling 3, 1, 2 and at most two epochs."""
    weight = get(lit([3, 1, 2]), (col("source_no") % 3).cast("int"))
    return mix_sources(docs, weight, volume=1.5, max_epochs=2)


def load_default_tokenizer(spark: SparkSession) -> SharedTokenizer:
    """Load the byte-level BPE tokenizer from ``TOKENIZER_DIR``."""
    return SharedTokenizer(spark, get_tokenizer_path(TOKENIZER_NAME))


def get_pseudonym_secret(spark: SparkSession) -> str:
    """Return the secret from the session config, or an insecure default suitable only for testing."""
    if secret := spark.conf.get(SECRET_CONFIG_KEY, None):
        return secret
    logger.warning(
        "%s is not set, so anybody could undo these pseudonyms", SECRET_CONFIG_KEY
    )
    return "not a secret"


def _refresh_char_count(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars`` for rows with non-null text, if the column exists."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", coalesce(length("text").cast("long"), col("n_chars"))
    )
