"""Redirect-aware URL filtering using only built-in Spark functions.

A blocklist contains specific URLs, but the same page is often reachable through aliases. Redirects and canonical links
group equivalent URLs into connected components. Blocking one URL blocks its whole component, except for URLs that a
rule explicitly allows.

Only URLs are shuffled, never page contents. Rules are matched with equi-joins, so one host may have millions of them.
Join inputs are materialized so that the planner knows their sizes and adaptive query execution can handle skew on a
host, URL or component.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from liftline.llm.frames import materialize
from liftline.llm.graph import connected_components, relabel
from liftline.llm.urls import (
    normalize_url,
    extract_alias_urls,
    host_and_parents,
    extract_host,
    extract_path,
    resolve_url,
)
from liftline.operators.joins import lookup_join

ALLOW, BLOCK = "allow", "block"


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a DataFrame from a short list of ``(action, host, path)`` rules. Read large blocklists from files instead."""
    rows = F.array(*(F.struct(*map(F.lit, rule)) for rule in rules))
    return spark.range(0, 1, 1, 1).select(
        F.inline(rows.cast("array<struct<action:string, host:string, path:string>>"))
    )


def _deduplicate_rules(rules: DataFrame) -> DataFrame:
    """Keep one ``action`` per ``domain`` and path ``prefix``. Allow takes precedence when rules conflict."""
    action = F.lower("action")
    valid_action = F.when(action.isin(ALLOW, BLOCK), action).otherwise(
        F.raise_error("A rule must say allow or block")
    )
    domain = extract_host(F.concat(F.lit("://"), "host"))
    prefix = F.coalesce("path", F.lit(""))
    return rules.groupBy(domain.alias("domain"), prefix.alias("prefix")).agg(
        F.min(valid_action).alias("action")
    )


def _match_longest_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return ``(url, rule, action)`` with the longest rule for each distinct matched URL, preferring allow on ties.

    Each path is truncated to the prefix lengths used by its domains' rules, and the prefixes serve as join keys. The
    work per URL is therefore bounded by its length, regardless of the number of rules.
    """
    prefix_lengths = materialize(
        rules.groupBy("domain").agg(F.collect_set(F.length("prefix")).alias("lengths")),
        "rule-lengths",
    )
    url = F.col("url")
    path = F.col("path")
    rule_name = F.concat("domain", "prefix")
    prefixes = F.transform(
        F.filter("lengths", lambda size: size <= F.length(path)),
        lambda size: F.left(path, size),
    )
    return (
        urls.select(
            url, extract_host(url).alias("host"), extract_path(url).alias("path")
        )
        .withColumn("domain", F.explode(host_and_parents(F.col("host"))))
        .join(prefix_lengths, "domain")
        .select(url, "domain", F.explode(prefixes).alias("prefix"))
        .join(rules, ["domain", "prefix"])
        .groupBy(url)
        .agg(
            F.min(
                F.struct(-F.length(rule_name), "action", rule_name.alias("rule"))
            ).alias("longest")
        )
        .select(url, "longest.rule", "longest.action")
    )


def extract_redirects(
    pages: DataFrame, url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """Extract ``(source, target)`` pairs from the canonical links and meta refresh redirects in the pages' HTML."""
    links = pages.select(
        F.col(url_col).alias("source"),
        F.explode(extract_alias_urls(F.col(html_col))).alias("link"),
    )
    return links.select(
        "source", resolve_url(F.col("link"), F.col("source")).alias("target")
    ).dropna()


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    redirects: DataFrame,
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """Return each page's id, ``host``, ``path``, ``rule``, ``verdict`` and any ``inherited_rule`` from an alias.

    ``rules`` has columns ``action``, ``host`` and ``path``. A rule matches by path prefix on its host and all
    subdomains, and the longest match determines the verdict. An unmatched URL is blocked if ``redirects`` (``source``,
    ``target``), treated as undirected edges, connect it to a blocked URL, even one that is not in ``pages``. Otherwise
    it is allowed.

    A URL that is null or lacks ``://`` has an empty host and path, has no aliases, and is allowed. Duplicate rows are
    preserved, and other columns are ignored.
    """
    url = F.col("url")
    normalized_url = normalize_url(F.col("url"))
    page_urls = materialize(
        pages.select(
            F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("url")
        ),
        "addresses",
    )
    edges = materialize(
        redirects.select(
            F.col("source").cast("string"), F.col("target").cast("string")
        ),
        "redirects",
    )
    all_urls = page_urls.select(url).union(
        edges.select(F.explode(F.array("source", "target")))
    )

    matched_urls = materialize(
        _match_longest_rules(all_urls, materialize(_deduplicate_rules(rules), "rules")),
        "ruled-addresses",
    )
    components = connected_components(
        edges.select(normalize_url(F.col("source")), normalize_url(F.col("target")))
    )
    blocked_urls = relabel(
        matched_urls.where(F.col("action") == BLOCK).withColumn(
            "component", normalized_url
        ),
        "component",
        components,
    )
    inherited_rules = materialize(
        blocked_urls.groupBy("component").agg(F.min("rule").alias("inherited")),
        "blocked-components",
    )

    pages_with_rule = page_urls.join(
        matched_urls.hint("merge"), "url", "left"
    ).withColumn("component", normalized_url)
    joined_df = lookup_join(
        relabel(pages_with_rule, "component", components),
        inherited_rules,
        "component",
        "left",
    )
    fallback_action = F.when(F.col("inherited").isNull(), ALLOW).otherwise(BLOCK)
    return joined_df.select(
        F.col("id").alias(id_col),
        extract_host(url).alias("host"),
        extract_path(url).alias("path"),
        "rule",
        F.coalesce("action", fallback_action).alias("verdict"),
        F.when(F.col("rule").isNull(), F.col("inherited")).alias("inherited_rule"),
    )
