from __future__ import annotations

import re
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from liftline.llm import graph, queries
from liftline.llm.graph import connected_components
from liftline.llm.gray_index import GrayIndex, gray_rank
from liftline.llm.simhash import (
    SimHashConfig,
    drop_near_duplicates,
    find_fingerprint_edges,
    find_near_duplicate_groups,
)
from liftline.runtime import literal_table
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_sorted_by_id, documents, prose


def plain_fingerprint(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = [
        b" ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array([xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64)
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def brute_force_components(fingerprints, max_distance):
    """Label each fingerprint with the lowest index in its connected component, using all-pairs Hamming distances."""
    adjacency = np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance
    labels = np.arange(len(fingerprints))
    while not np.array_equal(
        new_labels := np.where(adjacency, labels, len(fingerprints)).min(axis=1), labels
    ):
        labels = new_labels
    return labels


def make_clustered_fingerprints(seed, count=1500):
    """Generate distinct fingerprints, drawing a third from one dense cluster and the rest from short random walks."""
    rng = np.random.default_rng(seed)
    bit_flips = np.uint64(1) << rng.integers(0, 64, (count, 3)).astype(np.uint64)
    bit_flips[rng.random(bit_flips.shape) < 0.3] = 0
    steps = np.bitwise_xor.reduce(bit_flips, axis=1)
    jumps = rng.integers(0, 2**64, count, np.uint64) * (rng.random(count) < 0.2)
    walks = np.bitwise_xor.accumulate(steps ^ jumps)
    return np.unique(
        np.append(
            np.where(np.arange(count) < count // 3, steps, walks),
            ~np.uint64([0, 1, 2**63]),
        )
    )


def test_adjacent_gray_codes_differ_by_one_bit(spark):
    codes_df = (
        spark.range(256)
        .select(F.shiftleft("id", 56).alias("code"))
        .orderBy(gray_rank(F.col("code")))
    )
    sorted_codes = codes_df.toArrow()["code"].to_numpy().view(np.uint64)
    assert sorted_codes[0] == 0
    assert set(np.bitwise_count(sorted_codes[1:] ^ sorted_codes[:-1])) == {1}


@pytest.mark.parametrize("size", [1, 2, 5, 64, 700])
def test_index_finds_exactly_the_pairs_within_hamming_distance(size):
    left = make_clustered_fingerprints(0)[:size]
    right = make_clustered_fingerprints(0)[::2]
    actual = [
        pair
        for batch in GrayIndex(left).close_pairs(GrayIndex(right), 3)
        for pair in zip(*batch, strict=True)
    ]
    assert sorted(actual) == list(
        zip(*np.nonzero(np.bitwise_count(left[:, None] ^ right) <= 3), strict=True)
    )


@pytest.mark.parametrize(
    "settings",
    [
        SimHashConfig(),
        SimHashConfig(shard_size=16),
        SimHashConfig(max_distance=4, shard_size=100),
    ],
)
def test_fingerprint_edges_yield_same_components_as_brute_force(spark, settings):
    fingerprints = make_clustered_fingerprints(1)
    signed_fingerprints = fingerprints.view(np.int64).tolist()
    edges_df = find_fingerprint_edges(
        literal_table(spark, zip(signed_fingerprints), "fingerprint long"), settings
    )
    components = dict(connected_components(edges_df).collect())
    first_indices = {}
    actual = [
        first_indices.setdefault(components.get(node, node), i)
        for i, node in enumerate(signed_fingerprints)
    ]
    assert (
        actual == brute_force_components(fingerprints, settings.max_distance).tolist()
    )


def test_chain_and_star_graphs_each_form_one_component(spark):
    chain_df = spark.range(300).select("id", (F.col("id") + 1).alias("next"))
    star_df = spark.range(1001, 4000).select("id", F.lit(1000))
    ignored_df = literal_table(
        spark, [(5000, 5000), (5001, None), (None, None)], "a long, b long"
    )
    components_df = connected_components(
        chain_df.union(star_df).union(star_df).union(ignored_df)
    )
    summary_df = (
        components_df.groupBy("component")
        .agg(F.min("node"), F.count("*"))
        .drop("component")
    )
    assert sorted(summary_df.collect()) == [(0, 301), (1000, 3000)]


def test_large_star_graph_converges_within_two_iterations(spark, monkeypatch):
    monkeypatch.setattr(graph, "_leaders", Mock(wraps=graph._leaders))
    assert (
        connected_components(spark.range(1, 20_000).select("id", F.lit(0))).count()
        == 20_000
    )
    assert graph._leaders.call_count <= 2


def test_edge_case_fingerprints_match_reference(spark):
    groups = (
        find_near_duplicate_groups(documents(spark, EDGE_CASE_TEXTS))
        .toArrow()
        .sort_by("doc_id")
        .to_pydict()
    )
    assert [value % 2**64 for value in groups["fingerprint"]] == list(
        map(plain_fingerprint, EDGE_CASE_TEXTS)
    )
    assert groups["component_id"][:6] == [0, 0, 0, 3, 4, 4]


def test_simhash_query_matches_brute_force(spark, corpus_dir):
    texts = collect_sorted_by_id(
        spark.read.parquet(f"{corpus_dir}/documents.parquet"), "text"
    )
    fingerprints = np.array(list(map(plain_fingerprint, texts)), np.uint64)
    result = (
        queries.simhash_components(spark, corpus_dir)
        .toArrow()
        .sort_by("doc_id")
        .to_pydict()
    )
    assert result["fingerprint"] == [
        f"{fingerprint:016x}" for fingerprint in fingerprints
    ]
    assert (
        result["component_id"]
        == brute_force_components(fingerprints, 2).tolist()
        != result["doc_id"]
    )


def test_large_duplicate_group_does_not_skew_partitions(spark, no_broadcasts, request):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    request.addfinalizer(
        lambda: spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    )
    docs_df = spark.range(3000).selectExpr(
        "id AS doc_id", "md5(string(if(id % 2 = 1, 1, id))) AS text"
    )
    groups_pdf = (
        find_near_duplicate_groups(docs_df)
        .withColumn("task", F.spark_partition_id())
        .toPandas()
        .sort_values("doc_id")
    )
    assert groups_pdf["component_id"].tolist() == [
        1 if doc_id % 2 else doc_id for doc_id in range(3000)
    ]
    assert groups_pdf["task"].value_counts().max() < 600


@pytest.mark.parametrize("too_many_to_broadcast", [False, True])
def test_deduplication_keeps_exactly_one_row_per_group(
    spark, request, too_many_to_broadcast
):
    if too_many_to_broadcast:
        request.getfixturevalue("no_broadcasts")
    long_text = prose(1, 5000)
    rows = [
        (5, long_text),
        (3, long_text + " the"),
        (None, long_text.upper()),
        (7, prose(2)),
        (7, prose(2)),
        (7, prose(3)),
    ]
    docs_df = literal_table(
        spark,
        [*rows, (None, prose(4)), (9, None), (8, " ")],
        "doc_id long, text string",
    )
    expected = [
        (3, long_text + " the"),
        (7, prose(2)),
        (7, prose(3)),
        (None, prose(4)),
        (8, " "),
    ]
    assert sorted(
        map(tuple, drop_near_duplicates(docs_df).collect()), key=str
    ) == sorted(expected, key=str)


def test_dropping_few_duplicates_does_not_shuffle_remaining_rows(spark):
    docs_df = spark.range(0, 400, 1, 4).selectExpr(
        "id AS doc_id", "md5(string(id % 390)) AS text"
    )
    deduplicated_df = drop_near_duplicates(docs_df).withColumn(
        "task", F.spark_partition_id()
    )
    assert collect_sorted_by_id(deduplicated_df, "task") == [
        doc_id // 100 for doc_id in range(390)
    ]
