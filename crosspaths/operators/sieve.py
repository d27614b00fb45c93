"""A size-bounded Bloom filter that prunes most rows before the shuffle of a selective join."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    col,
    get,
    lit,
    pmod,
    shiftright,
    when,
    xxhash64,
)

DOUBTFUL = "_doubtful"

# The filter is stored as a table of 1,024-bit pages, so this caps its bit array at 64 MB.
MAX_PAGES = 1 << 19

_WORDS_PER_PAGE, _VALUES_PER_PAGE = 16, 32

# At this many values per page, the false positive rate is about 50%.
_MOST_VALUES_PER_PAGE = 512


def fits_bloom_filter(wanted: DataFrame) -> bool:
    """Return whether a maximum-size Bloom filter would reject most rows not in ``wanted``."""
    return wanted.count() <= MAX_PAGES * _MOST_VALUES_PER_PAGE


def flag_bloom_matches(
    rows: DataFrame,
    wanted: DataFrame,
    key: str | Sequence[str],
    max_pages: int = MAX_PAGES,
) -> DataFrame:
    """Add a non-null ``DOUBTFUL`` flag that is true if the row's ``key`` may be in ``wanted``.

    ``rows`` is not shuffled, and ``wanted`` is read twice. The filter is broadcast and capped at
    ``max_pages``. False positives increase once ``wanted`` exceeds that capacity, so always follow
    this with an exact join.
    """
    key_hash = xxhash64(key) if isinstance(key, str) else xxhash64(*key)
    n_pages = min(wanted.count() // _VALUES_PER_PAGE + 1, max_pages)

    def hash_bucket(bit_offset: int, n_buckets: int) -> Column:
        return pmod(shiftright(key_hash, bit_offset), lit(n_buckets)).cast("int")

    one = lit(1).cast("long")
    bit_masks = (
        call_function("shiftleft", one, hash_bucket(bit_offset, 64))
        for bit_offset in (0, 6, 12)
    )
    mask = reduce(Column.bitwiseOR, bit_masks)
    word_index = hash_bucket(18, _WORDS_PER_PAGE)
    page_index = hash_bucket(22, n_pages).alias("_page")

    words = (
        bit_or(when(col("word") == i, col("mask"))) for i in range(_WORDS_PER_PAGE)
    )
    pages = (
        wanted.select(page_index, word_index.alias("word"), mask.alias("mask"))
        .repartition("_page")
        .groupBy("_page")
        .agg(array(*words).alias("_words"))
    )
    return (
        rows.select("*", page_index)
        .join(broadcast(pages), "_page", "left")
        .withColumn(
            DOUBTFUL, get("_words", word_index).bitwiseAND(mask).eqNullSafe(mask)
        )
        .drop("_page", "_words")
    )


def sift(
    rows: DataFrame,
    wanted: DataFrame,
    key: str | Sequence[str],
    max_pages: int = MAX_PAGES,
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` by ``key`` into possible matches in ``wanted`` and definite non-matches."""
    flagged = flag_bloom_matches(rows, wanted, key, max_pages)
    might_match = col(DOUBTFUL)
    return flagged.filter(might_match).drop(DOUBTFUL), flagged.filter(
        ~might_match
    ).drop(DOUBTFUL)
