"""All hosts in these tests are synthetic."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from liftline.llm import queries
from liftline.llm.url_filter import (
    apply_url_rules,
    extract_redirects,
    create_rule_table,
)
from liftline.runtime import literal_table
from tests.helpers import assert_same_rows
from tests.llm.corpus import collect_sorted_by_id, run_duckdb_query


def make_canonical_link_html(target):
    return f'<head><LINK href="{target}" rel=canonical></head>'


def refresh(target):
    return f'<meta http-equiv="refresh" content="0; URL={target}">'


@pytest.fixture
def judge(spark):
    def apply_rules(pages, redirects=(), rules=queries.URL_RULES):
        rows = [(page_id, *page) for page_id, page in enumerate(pages)]
        pages_df = literal_table(spark, rows, "page_id long, url string, html string")
        redirects_df = extract_redirects(pages_df).union(
            literal_table(spark, redirects, "source string, target string")
        )
        return apply_url_rules(pages_df, create_rule_table(spark, rules), redirects_df)

    return apply_rules


def test_parses_urls_and_applies_longest_matching_rule(judge):
    cases = {
        "HTTPS://WWW.Example.COM/en/a?x=/1#y": (
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
            "allow",
        ),
        "http://a.b.example.com/en/": (
            "a.b.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://example.com?next=http://x.net/es/": ("example.com", "", None, "allow"),
        "://net/fr/\nx": ("net", "/fr/\nx", "net/fr/", "block"),
        "http://É.net:81/es/": ("É.net:81", "/es/", None, "allow"),
        f"http://{'a.' * 5000}net/es/": (
            f"{'a.' * 5000}net",
            "/es/",
            "net/es/",
            "block",
        ),
        "site.net/es/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    result_df = (
        judge((url, None) for url in cases)
        .orderBy("page_id")
        .select("host", "path", "rule", "verdict")
    )
    assert result_df.collect() == list(cases.values())


def test_blocks_propagate_to_aliases_unless_explicitly_allowed(judge):
    cases = [
        ("http://one.org/a", refresh("//two.org/deep/b"), "block"),
        (
            "https://www.two.org/deep/b?utm_source=feed#top",
            make_canonical_link_html("../c?p=1&amp;q=2"),
            "block",
        ),
        (
            "http://two.org/c/?p=1&q=2",
            make_canonical_link_html("http://uncrawled.net/es/d"),
            "block",
        ),
        ("http://shop.com/e", make_canonical_link_html("http://one.org/a"), "allow"),
        ("http://moved-here.org/f", "", "block"),
        ("http://two.org/c?p=2", make_canonical_link_html(""), "allow"),
        (
            "http://three.org/g",
            f"<!-- {make_canonical_link_html('http://one.org/a')} -->" + refresh("/h"),
            "allow",
        ),
        ("http://three.org/h", refresh("g"), "allow"),
        (None, make_canonical_link_html("http://one.org/a"), "allow"),
    ]
    result_df = judge(
        [case[:2] for case in cases],
        [("http://one.org/a", "http://moved-here.org/f"), (None, None)],
    )
    assert collect_sorted_by_id(result_df, "verdict", "page_id") == [
        case[2] for case in cases
    ]
    assert collect_sorted_by_id(result_df, "inherited_rule", "page_id") == [
        "net/es/" if case[2] == "block" else None for case in cases
    ]


def test_allow_takes_precedence_on_tie_and_invalid_actions_are_rejected(judge):
    pages = [("http://a.org/x", None)]
    assert (
        judge(pages, rules=[("block", "a.org", "/"), ("allow", "A.org", "/")]).first()[
            "verdict"
        ]
        == "allow"
    )
    assert judge(pages, rules=[]).first()["rule"] is None
    with pytest.raises(PySparkException, match="allow or block"):
        judge(pages, rules=[("deny", "a.org", "/")])


def test_scales_to_many_rules_for_one_host(spark, no_broadcasts):
    pages_df = spark.range(200_000).selectExpr(
        "id AS page_id", "concat('http://m.clips.org/v/', id, '/play') AS url"
    )
    block_rules_df = pages_df.where("page_id % 2 = 0").selectExpr(
        "'block'", "'clips.org'", "concat('/v/', page_id, '/')"
    )
    rules_df = create_rule_table(spark, [("allow", "org", "/")]).union(block_rules_df)
    result_df = apply_url_rules(
        pages_df, rules_df, literal_table(spark, [], "source string, target string")
    )
    expected = [
        "org/" if page_id % 2 else f"clips.org/v/{page_id}/"
        for page_id in range(200_000)
    ]
    assert collect_sorted_by_id(result_df, "rule", "page_id") == expected


def test_hot_host_and_component_keys_do_not_skew_partitions(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        }
    )
    url = F.expr(
        "concat('http://', if(id % 2 = 0, 'farm', concat('site', id)), '.org/', id)"
    )
    pages_df = spark.range(0, 40_000, 1, 8).select(
        F.col("id").alias("page_id"), url.alias("url")
    )
    redirects_df = pages_df.where("page_id % 2 = 0").selectExpr(
        "url AS source", "'http://parked.net/es/' AS target"
    )
    result_df = apply_url_rules(
        pages_df, create_rule_table(spark, queries.URL_RULES), redirects_df
    )
    result_pdf = result_df.withColumn("task", F.spark_partition_id()).toPandas()
    assert (
        (result_pdf["verdict"] == "block") == (result_pdf["page_id"] % 2 == 0)
    ).all()
    assert result_pdf["task"].value_counts().max() < len(result_pdf) / 5


def test_url_query_matches_reference_sql(spark, corpus_dir):
    result_df = queries.url_verdicts(spark, corpus_dir)
    action = F.when(F.isnotnull("rule"), F.col("verdict"))
    rule_matches_df = result_df.select(
        "page_id", "host", "path", "rule", action.alias("action")
    )
    assert_same_rows(rule_matches_df, run_duckdb_query("url_rule_matches", corpus_dir))
