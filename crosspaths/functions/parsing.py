"""Lenient parsing of the log's numeric text fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_replace, when

# Event kind codes, stored in the log's third field.
ENTRY = 1
EXIT = 2

_PLAIN_DIGITS_PATTERN = r"\A[0-9]{1,18}\z"
_SIGNED_DECIMAL_PATTERN = r"\A\s*+([+-]?)(?=\.?[0-9])([0-9]*+)\.?[0-9]*+\s*+\z"


def parse_integer(text: Column, data_type: str) -> Column:
    """Parse text as an integer of ``data_type``, returning null for invalid input.

    Surrounding whitespace, a sign and leading zeros are accepted, and fractions are truncated
    towards zero. Words, dates, exponents, non-ASCII digits and out-of-range numbers return null.
    The result does not depend on the session's ANSI setting.
    """
    # The replacement is the sign, a literal zero (so that ".5" keeps a digit), then the digits.
    integer_part = regexp_replace(text, _SIGNED_DECIMAL_PATTERN, "$10$2")
    return when(text.rlike(_SIGNED_DECIMAL_PATTERN), integer_part.try_cast(data_type))


def parse_time(text: Column) -> Column:
    """Parse an event time to a bigint, with a fast path for plain digits."""
    return when(text.rlike(_PLAIN_DIGITS_PATTERN), text.try_cast("bigint")).otherwise(
        parse_integer(text, "bigint")
    )


def parse_kind(text: Column) -> Column:
    """Parse an event kind to an int, with a fast path for the entry and exit codes."""
    return (
        when(text == str(ENTRY), ENTRY)
        .when(text == str(EXIT), EXIT)
        .otherwise(parse_integer(text, "int"))
    )


def is_known_kind(kind: Column) -> Column:
    """Return true for an entry or exit code and false for anything else, including null."""
    return coalesce(kind.isin(ENTRY, EXIT), lit(False))
