"""Parse URLs and extract redirect and canonical link targets from HTML."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_remove,
    concat,
    greatest,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    transform,
    translate,
    when,
)

from crosspaths.llm.columns import let, null_to_empty

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"

# Comments and scripts are matched only to skip the tags inside them.
_TAGS_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*+)>)"
)
_CANONICAL_PATTERN = r"""(?is)^link(?=.*\srel\s*=\s*["']?canonical\b).*?\shref\s*=\s*["']?\s*([^"'\s]+)"""
_REFRESH_PATTERN = (
    r"""(?is)^meta(?=.*\shttp-equiv\s*=\s*["']?refresh\b)"""
    r""".*?\scontent\s*=\s*["']?[\d.\s]*[;,]\s*(?:url\s*=\s*)?+["']?([^"'\s]+)"""
)


def url_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` to ``/``, ``?`` or ``#``, lowercasing ASCII only."""
    return translate(_extract_url_part(url, 1), ascii_uppercase, ascii_lowercase)


def url_path(url: Column) -> Column:
    """Extract the path, up to ``?`` or ``#``. Like the host, it is empty if ``://`` is missing."""
    return _extract_url_part(url, 2)


def url_address(url: Column) -> Column:
    """Normalize a URL to ``://host/path?query`` (no scheme or fragment); null if it has no host."""
    host, path = url_host(url), url_path(url)
    absolute_path = when(path == "", "/").otherwise(path)
    return when(
        host != "", concat(lit("://"), host, absolute_path, _extract_url_part(url, 3))
    )


def extract_target_urls(url: Column, html: Column) -> Column:
    """Return a page's canonical link and meta refresh targets, with null for non-URL targets."""

    def extract_reference(tag: Column) -> Column:
        target = concat(
            regexp_extract(tag, _CANONICAL_PATTERN, 1),
            regexp_extract(tag, _REFRESH_PATTERN, 1),
        )
        return replace(target, lit("&amp;"), lit("&"))

    references = transform(
        regexp_extract_all(null_to_empty(html), lit(_TAGS_PATTERN), 1),
        extract_reference,
    )
    return transform(array_remove(references, ""), lambda ref: resolve_url(url, ref))


def resolve_url(base_url: Column, reference: Column) -> Column:
    """Resolve a possibly relative ``reference`` against ``base_url``; the scheme may be omitted."""
    path, suffix = regexp_extract(reference, "^[^?#]*", 0), regexp_extract(
        reference, "[?#].*", 0
    )
    base_dir = regexp_extract(url_path(base_url), "(?s)^(.*)/", 1)
    merged_path = (
        when(path == "", url_path(base_url))
        .when(path.startswith("/"), path)
        .otherwise(concat(base_dir, lit("/"), path))
    )
    return (
        when(reference.rlike("^[A-Za-z][A-Za-z0-9+.-]*://"), reference)
        .when(reference.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), None)
        .when(reference.startswith("//"), concat(lit(":"), reference))
        .when(reference.startswith("#"), base_url)
        .otherwise(
            concat(
                lit("://"),
                url_host(base_url),
                let(merged_path, _remove_dot_segments),
                suffix,
            )
        )
    )


def _extract_url_part(url: Column, group: int) -> Column:
    return regexp_extract(null_to_empty(url), _URL_PARTS_PATTERN, group)


def _remove_dot_segments(path: Column) -> Column:
    """Resolve the ``.`` and ``..`` segments in an absolute path."""

    def apply_segment(acc: Column, segment: Column) -> Column:
        return (
            when(segment == ".", acc)
            .when(segment == "..", F.slice(acc, 1, greatest(size(acc) - 1, lit(1))))
            .otherwise(array_append(acc, segment))
        )

    segments = split(regexp_replace(path, r"/\.\.?\z", "$0/"), "/")
    return array_join(
        aggregate(segments, array().cast("array<string>"), apply_segment), "/"
    )
