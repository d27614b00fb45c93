"""Small synthetic corpora and reference tokenization helpers for tests."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from crosspaths.llm.stages import TOKENIZER_NAME
from crosspaths.llm.tokenizing import get_tokenizer_path
from tests.support import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names that the operators use for intermediate and output columns.
CONFLICTING_COLUMNS = (
    "key row size start length offset origin block node group count label score weight ids prompt "
    "norm rank host path rule verdict kept n_words findings source_no _salt _range a.b"
).split()


def generate_text(
    n_words: int, seed: object, alphabet: str = "aeioubdgklmnprst"
) -> str:
    """Generate sentences of random words in which repeated bigrams are very unlikely."""
    rng = random.Random(str(seed))
    words = [
        "".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(n_words)
    ]
    delimited = (
        word + (".\n" if i % 17 == 16 else " ") for i, word in enumerate(words)
    )
    return "".join(delimited).strip()


def replace_random_words(text: str, n_edits: int, seed: object) -> str:
    """Return the text with ``n_edits`` randomly chosen words replaced."""
    rng = random.Random(str(seed))
    words = split_words(text)
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = generate_text(1, (seed, i))
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def enumerate_texts(texts: Iterable[str | None]) -> list[tuple[int, str | None]]:
    return list(enumerate(texts))


def make_edge_case_rows(first_id: int = 9_000) -> list[tuple[int | None, str | None]]:
    """Build null, empty, blank and very long texts, a duplicate row, and duplicate and null IDs."""
    texts = [
        None,
        "",
        " \n\t ",
        generate_text(30_000, "long"),
        generate_text(40, "twice"),
        generate_text(50, "one"),
    ]
    rows = list(enumerate(texts, first_id))
    return [
        *rows,
        rows[4],
        (rows[5][0], generate_text(60, "other")),
        (None, generate_text(45, "nameless")),
    ]


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text[, lang[, source]])`` rows, padded with nulls."""
    padded = [(*row, None, None, None)[:5] for row in rows]
    return make_df(spark, padded, DOCUMENTS_SCHEMA).repartition(partitions)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(f"extra {name}") for name in CONFLICTING_COLUMNS})


@cache
def plain_tokenizer(name: str = TOKENIZER_NAME) -> Tokenizer:
    return Tokenizer.from_file(get_tokenizer_path(name))


def reference_token_ids(text: str | None, name: str = TOKENIZER_NAME) -> list[int]:
    return plain_tokenizer(name).encode(text or "", add_special_tokens=False).ids
