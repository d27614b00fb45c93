"""Keyed, format-preserving pseudonymization of PII.

A card number maps to another valid card number, a date to another date, and so on. The mapping is
a keyed permutation, so it is consistent across documents and runs, distinct values never collide,
and no lookup table is needed. It runs as a single projection, with no shuffle and no Python on the
executors.
"""

from __future__ import annotations

from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    size,
    struct,
    transform,
    when,
)

from crosspaths.llm.columns import let
from crosspaths.llm.feistel import Cipher
from crosspaths.llm.identifiers import IdentifierFormat
from crosspaths.llm.notations import AFTER, BEFORE, PII_PATTERNS
from crosspaths.llm.spans import find_all_matches, replace_spans, remove_overlaps

PII_KINDS = frozenset(fmt.kind for fmt, _ in PII_PATTERNS)

# Every format contains a digit or "@", so texts with neither can skip the full search.
_PII_PREFILTER_PATTERN = "[0-9@]"

_RESULT_SCHEMA = (
    "struct<text: string, findings: array<struct<kind: string, pseudonym: string>>>"
)


def pseudonymize(
    docs: DataFrame,
    secret: str,
    *,
    kinds: Collection[str] = PII_KINDS,
    findings: str | None = None,
) -> DataFrame:
    """Replace PII in the ``text`` column with pseudonyms, optionally limited to ``kinds``.

    Every pattern is tried at every position. Candidates that fail validation, such as sixteen
    digits with a wrong check digit, are left unchanged and do not suppress other matches. Overlaps
    between valid matches are resolved by ``PII_PATTERNS`` order, then by earliest start. A value's
    pseudonym is therefore independent of adjacent text, unless the two form an equally valid match:
    a short phone number from a country with variable-length numbers absorbs a following number.

    If ``findings`` is set, a column of that name lists each replacement's ``kind`` and
    ``pseudonym`` in text order, overwriting any existing column. All other columns and all rows,
    including duplicates, are preserved. Null text stays null and has no findings, and empty text
    stays empty. Texts are searched in full and access keys are replaced in full, regardless of
    length. Empty input produces no rows.

    Anyone with the secret can reverse the replacement. Keys derived from it appear in the query
    plan, so application logs are as sensitive as the secret itself.
    """
    if not kinds or set(kinds) - PII_KINDS:
        raise ValueError(f"choose kinds among {sorted(PII_KINDS)}")
    cipher = Cipher.from_secret(secret)
    text = col("text")
    pseudonymized = let(
        make_valid_utf8(text),
        lambda valid_text: _pseudonymize_text(valid_text, kinds, cipher),
    )
    result = coalesce(
        when(text.rlike(_PII_PREFILTER_PATTERN), pseudonymized),
        struct(text, array()).cast(_RESULT_SCHEMA),
    )
    if findings is None:
        return docs.withColumn("text", result["text"])
    result_df = docs.withColumn("text", result)
    return result_df.withColumns({"text": text["text"], findings: text["findings"]})


def _pseudonymize_text(text: Column, kinds: Collection[str], cipher: Cipher) -> Column:
    """Return a struct of pseudonymized ``text`` and ``findings``, or null if no PII is found."""
    formats, patterns = zip(
        *(entry for entry in PII_PATTERNS if entry[0].kind in kinds)
    )

    def dispatch_by_format(
        span: Column, func: Callable[[IdentifierFormat, Column], Column]
    ) -> Column:
        def build_branch(fmt: IdentifierFormat) -> Column:
            ranks = [
                rank for rank, pattern_fmt in enumerate(formats) if pattern_fmt is fmt
            ]
            return when(span["rank"].isin(ranks), func(fmt, span["value"]))

        return coalesce(*map(build_branch, dict.fromkeys(formats)))

    def is_valid(span: Column) -> Column:
        return dispatch_by_format(span, lambda fmt, value: fmt.is_valid(value))

    def build_finding(fmt: IdentifierFormat, value: Column) -> Column:
        pseudonym = fmt.pseudonym(value, cipher.tweaked(fmt.kind))
        return struct(lit(fmt.kind).alias("kind"), pseudonym.alias("pseudonym"))

    def apply_replacements(spans: Column) -> Column:
        result = let(
            transform(spans, lambda span: dispatch_by_format(span, build_finding)),
            lambda findings: struct(
                replace_spans(text, spans, findings["pseudonym"]), findings
            ),
        )
        return when(size(spans) > 0, result.cast(_RESULT_SCHEMA))

    candidates = find_all_matches(text, patterns, BEFORE, AFTER)
    return let(remove_overlaps(F.filter(candidates, is_valid)), apply_replacements)
