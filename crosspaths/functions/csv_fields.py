"""Column expressions for parsing CSV lines with a variable number of fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substring_index,
    transform,
    when,
)

_QUOTED_CONTENT_PATTERN = r'[^"]*+(?:""[^"]*+)*+'
_FIELD_AND_COMMA_PATTERN = rf'("{_QUOTED_CONTENT_PATTERN}"|[^,]*+),'
_QUOTED_FIELD_PATTERN = r'(?s)\A"(.*)"\z'


def is_blank(line: Column) -> Column:
    """Return true if the line is null, empty or only whitespace."""
    return coalesce(~(line.contains(",") | line.rlike(r"\S")), lit(True))


def has_line_break(text: Column) -> Column:
    """Return true if the text contains a newline or carriage return."""
    return text.contains("\n") | text.contains("\r")


def has_unclosed_quote(line: Column) -> Column:
    """Return true if the line's first field starts with a quote that is never closed."""
    return line.rlike(rf'\A"{_QUOTED_CONTENT_PATTERN}\z')


def get_field(line: Column, index: int) -> Column:
    """Return the field at zero-based ``index``, or null if it is empty or missing.

    Later fields are not parsed. A fully quoted field has its enclosing quotes stripped and may
    contain commas and escaped (doubled) quotes.
    """
    padded = concat(line, lit("," * (index + 1)))
    plain = substring_index(substring_index(padded, ",", index + 1), ",", -1)
    pattern = rf'\A(?:{_FIELD_AND_COMMA_PATTERN}){{{index}}}(?:"({_QUOTED_CONTENT_PATTERN})"|([^,]*+)),'
    quoted, unquoted = (regexp_extract(padded, pattern, group) for group in (2, 3))
    unescaped = concat(replace(quoted, lit('""'), lit('"')), unquoted)
    return nullif(when(line.contains('"'), unescaped).otherwise(plain), lit(""))


def split_fields(line: Column) -> Column:
    """Split a line into an array of fields, keeping trailing empty fields.

    A fully quoted field has its enclosing quotes stripped and may contain commas.
    """
    parsed_fields = transform(
        regexp_extract_all(concat(line, lit(",")), lit(_FIELD_AND_COMMA_PATTERN), 1),
        lambda field: regexp_replace(field, _QUOTED_FIELD_PATTERN, "$1"),
    )
    return when(line.contains('"'), parsed_fields).otherwise(split(line, ","))
