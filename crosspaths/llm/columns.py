"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    regexp_extract_all,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

# Words are separated by ASCII whitespace only.
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def words(text: Column | str) -> Column:
    """Split text into an ordered array of words. Null input returns an empty array."""
    return regexp_extract_all(null_to_empty(text), lit(WORD_PATTERN), 0)


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it.

    Spark does not eliminate common subexpressions across conditional branches or inside array
    lambdas, and it inlines a projected column's expression into every filter that uses the column.
    """
    return transform(array(value), lambda x: func(x))[0]


def row_struct(df: DataFrame) -> Column:
    """Pack all columns into a struct to avoid name collisions with an operator's own columns."""
    return struct(*map(_quoted_col, df.columns))


def row_hash(df: DataFrame) -> Column:
    """Hash all columns, casting them to strings to support any type."""
    return xxhash64(*(_quoted_col(name).cast("string") for name in df.columns))


def document_key() -> Column:
    """Build a non-null document join key that distinguishes different texts with the same id."""
    return struct(
        col("doc_id").cast("long").alias("doc_id"), xxhash64("text").alias("text_hash")
    )


def uniform(*cols: Column | str) -> Column:
    """Return a deterministic pseudorandom number in [0, 1) by hashing ``cols``."""
    return shiftrightunsigned(xxhash64(*cols), 11) / float(1 << 53)


def _quoted_col(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")
