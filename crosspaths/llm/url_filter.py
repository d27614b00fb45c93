"""Allow or block pages by URL, propagating blocks to every alias of a blocked URL.

Redirects and canonical links indicate that two URLs serve the same content. Each connected
component of that link graph is an alias group, and one blocked member blocks the whole group. Only
an explicit allow rule exempts a URL. No Python runs on the executors.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    greatest,
    inline,
    length,
    lit,
    regexp_replace,
    size,
    split,
    struct,
    substring_index,
    when,
)

from crosspaths.graphs.components import connected_components
from crosspaths.llm.columns import null_to_empty
from crosspaths.llm.urls import extract_target_urls, url_address, url_host, url_path
from crosspaths.operators.joins import lookup, salted_lookup
from crosspaths.sources.scratch import materialize, materialize_with_metrics, release

ALLOW, BLOCK = "allow", "block"


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Build a DataFrame from a few ``(verdict, host, path)`` rules; read large lists from files."""
    rule_structs = array(*(struct(*map(lit, rule)) for rule in rules))
    typed_rules = rule_structs.cast(
        "array<struct<verdict: string, host: string, path: string>>"
    )
    return spark.range(1, numPartitions=1).select(inline(typed_rules))


def filter_urls(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Evaluate each row of ``pages(page_id, url, html)`` against ``rules(verdict, host, path)``.

    A rule matches its host and all subdomains when its path is a prefix of the URL's path. The
    longest matching rule applies, and allow wins ties. A URL with no matching rule is blocked if a
    rule blocks any of its aliases, crawled or not, and is allowed otherwise. Aliases come from the
    pages' canonical links and meta refresh tags, and from the crawler's ``redirects(url, target)``.
    Scheme and fragment are ignored when comparing URLs.

    Returns ``page_id, url, host, path, rule, verdict, blocked_alias``. When a block is inherited
    from an alias, ``blocked_alias`` holds the lexicographically smallest blocked alias.

    A URL that is null or lacks ``://`` has an empty host and path and no aliases, and is allowed.
    Null HTML yields no links, and HTML is never truncated. Duplicate rows are preserved, extra
    columns are ignored, and empty input returns no rows. Rules with no host or an unknown verdict
    are ignored, and a rule with no path matches every path.
    """
    rule_index = _HostRuleIndex(rules)
    target_urls = extract_target_urls(col("url"), col("html"))
    crawled = materialize(
        pages.select("page_id", "url", target_urls.alias("targets")), "crawled"
    )
    links = crawled.select("url", explode("targets").alias("target"))
    if redirects is not None:
        links = links.unionByName(redirects.select("url", "target"))

    nodes = crawled.select("page_id", "url", url_address(col("url")).alias("node"))
    blocked = _find_blocked_aliases(links, rule_index)
    evaluated = rule_index.apply(
        salted_lookup(nodes, blocked, ["node"], col("page_id"), "left")
    )
    blocked_alias = when(col("rule").isNull(), col("blocked_alias"))
    alias_verdict = when(blocked_alias.isNull(), ALLOW).otherwise(BLOCK)
    return evaluated.select(
        "page_id",
        "url",
        "host",
        "path",
        "rule",
        coalesce("verdict", alias_verdict).alias("verdict"),
        blocked_alias.alias("blocked_alias"),
    )


def _find_blocked_aliases(links: DataFrame, rule_index: _HostRuleIndex) -> DataFrame:
    """Return ``(node, blocked_alias)`` for every URL in an alias group with a blocked member."""
    pairs = links.select(*map(url_address, map(col, ("url", "target")))).toDF(
        "source", "target"
    )
    edges = materialize(pairs.filter(col("source") != col("target")), "alias-links")
    nodes = edges.select(explode(array("source", "target")).alias("node")).distinct()
    alias_groups = materialize(connected_components(nodes, edges), "alias-classes")
    blocked_groups = (
        rule_index.apply(alias_groups.withColumn("url", col("node")))
        .filter(col("verdict") == BLOCK)
        .groupBy("group")
        .agg(regexp_replace(F.min("node"), "^://", "").alias("blocked_alias"))
    )
    members = salted_lookup(alias_groups, blocked_groups, ["group"], col("node"))
    blocked = materialize(members.select("node", "blocked_alias"), "blocked-aliases")
    release(edges, alias_groups)
    return blocked


class _HostRuleIndex:
    """Rules grouped by host, with one lookup per distinct host depth (number of labels).

    Matching takes a few joins on host suffixes and never explodes or re-aggregates the URL rows.
    The rules are materialized, and broadcast only if their actual size allows it. Otherwise the
    URLs for each suffix are spread across many tasks to avoid skew.
    """

    def __init__(self, rules: DataFrame) -> None:
        host = url_host(concat(lit("://"), col("host")))
        path = null_to_empty("path")
        # Fields are ordered by precedence, so the greatest struct is the rule to apply.
        entry = struct(
            length(concat(host, path)).alias("length"),
            (col("verdict") == ALLOW).alias("allows"),
            concat(host, path).alias("rule"),
            path.alias("path"),
            "verdict",
        )
        rules_by_host = (
            rules.filter((host != "") & col("verdict").isin(ALLOW, BLOCK))
            .groupBy(host.alias("suffix"))
            .agg(collect_set(entry).alias("entries"))
            .withColumn("depth", size(split("suffix", r"\.")))
        )
        self._by_host, metrics = materialize_with_metrics(
            rules_by_host, "url-rules", depths=collect_set("depth")
        )
        self._depths = sorted(metrics["depths"])

    def apply(self, urls: DataFrame) -> DataFrame:
        """Add ``host`` and ``path`` from ``url``, the best-matching ``rule`` and its ``verdict``."""

        def matches_path(entry: Column) -> Column:
            return col("path").startswith(entry["path"])

        no_match = lit(None).cast(self._by_host.schema["entries"].dataType.elementType)
        url, best = col("url"), col("best")
        result = urls.withColumns(
            {"host": url_host(url), "path": url_path(url), "best": no_match}
        )
        for depth in self._depths:
            host_rules = self._by_host.filter(col("depth") == depth).select(
                "suffix", "entries"
            )
            with_suffix = result.withColumn(
                "suffix", substring_index("host", ".", -depth)
            )
            result = (
                lookup(with_suffix, host_rules, "suffix", "left")
                .withColumn(
                    "best", greatest(best, array_max(F.filter("entries", matches_path)))
                )
                .drop("suffix", "entries")
            )
        return result.withColumns(
            {"rule": best["rule"], "verdict": best["verdict"]}
        ).drop("best")
