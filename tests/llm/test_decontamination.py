from __future__ import annotations

import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from liftline.llm import queries
from liftline.llm.arrays import lengths_to_offsets
from liftline.llm.decontamination import (
    MatchingConfig,
    decontaminate,
    find_contamination,
)
from liftline.llm.fm_index import FMIndex, suffix_array
from liftline.runtime import literal_table
from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    prose,
    run_duckdb_query,
)

SYMBOLS = st.sampled_from([1, 2, 3, 70_000])
BENCHMARK_ITEMS = [
    (10, prose(100, 30)),
    (9, prose(101, 13)),
    (2, "Two, words"),
    (3, prose(100, 30)),
    (3, prose(100, 30)),
]
BENCHMARK_ITEMS += [(4, None), (5, "?!"), (None, "漢字 😀"), (6, "spam spam spam")]


@pytest.fixture(scope="module")
def benchmark(spark):
    return literal_table(spark, BENCHMARK_ITEMS, "item_id long, text string")


def reference_tokenize(text):
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def reference_overlap(text):
    words = reference_tokenize(text)
    matched_positions = set()
    item_ids = set()
    for item_id, item in (
        (item_id, reference_tokenize(item)) for item_id, item in BENCHMARK_ITEMS
    ):
        ngram_size = min(len(item), 13)
        ngrams = {
            item[start : start + ngram_size]
            for start in range(len(item) - ngram_size + 1)
            if ngram_size
        }
        starts = [
            start
            for start in range(len(words))
            if words[start : start + ngram_size] in ngrams
        ]
        matched_positions.update(
            start + offset for start in starts for offset in range(ngram_size)
        )
        item_ids.update([str(item_id)] if starts and item_id is not None else [])
    return len(words), matched_positions, sorted(item_ids)


@settings(deadline=None, database=None, derandomize=True)
@given(
    part=st.lists(SYMBOLS, max_size=40),
    repeats=st.integers(1, 4),
    phrases=st.lists(st.lists(SYMBOLS, min_size=1, max_size=5), min_size=1),
)
def test_fm_index_matches_linear_scan(part, repeats, phrases):
    text = part * repeats
    lengths = np.array(list(map(len, phrases)))
    assert suffix_array(np.array([*text, 0])).tolist() == sorted(
        range(len(text) + 1), key=lambda start: text[start:]
    )
    matches = FMIndex(np.array(text, int), sample_every=5).find(
        np.concatenate(phrases), lengths_to_offsets(lengths)[:-1], lengths
    )
    assert sorted(zip(*matches, strict=True)) == [
        (phrase_index, start)
        for phrase_index, phrase in enumerate(phrases)
        for start in range(len(text))
        if text[start : start + len(phrase)] == phrase
    ]


@pytest.mark.parametrize(
    "matching", [MatchingConfig(), MatchingConfig(shard_bytes=500, block_bytes=400)]
)
def test_overlap_matches_brute_force_across_shard_and_block_sizes(
    spark, benchmark, matching
):
    item_words = prose(100, 30).split()
    short_excerpts = [" ".join(item_words[:12]), " ".join(item_words[12:24])]
    quoting_texts = [
        f"é {prose(1)} {'--'.join(item_words[3:20]).upper()} {prose(2)} {prose(101, 13)}",
        prose(101, 13) * 2,
    ]
    texts = [*short_excerpts, *quoting_texts, *EDGE_CASE_TEXTS]
    results = collect_sorted_by_id(
        find_contamination(documents(spark, texts).coalesce(1), benchmark, matching),
        "contamination",
    )
    for text, result in zip(texts, results, strict=True):
        n_words, matched_positions, item_ids = reference_overlap(text)
        assert (result["n_words"], result["n_hit"], result["items"]) == (
            n_words,
            len(matched_positions),
            item_ids,
        )
        assert result["contaminated"] == (0 < len(matched_positions) >= n_words / 20)
        assert {
            pos
            for span in result["spans"]
            for pos in range(span["first_word"], span["end_word"])
        } == matched_positions
        for span in result["spans"]:
            assert (
                reference_tokenize(text[span["start"] : span["end"]])
                == reference_tokenize(text)[span["first_word"] : span["end_word"]]
            )
    assert [result["items"] for result in results[:3]] == [[], [], ["10", "3", "9"]]


def test_drops_contaminated_documents_and_removes_matches_below_threshold(
    spark, benchmark
):
    passage = prose(101, 13).rstrip(".")
    texts = [
        f"é {passage} {prose(1, 246)}",
        f"é {passage} {prose(1, 247)}",
        prose(2),
        None,
    ]
    cleaned = decontaminate(
        documents(spark, texts).selectExpr("*", "length(text) AS n_chars"), benchmark
    )
    expected = [f"é  {prose(1, 247)}", prose(2), None]
    assert collect_sorted_by_id(cleaned, "text") == expected
    assert collect_sorted_by_id(cleaned, "n_chars") == [
        text and len(text) for text in expected
    ]


def test_empty_benchmark_leaves_documents_unchanged(spark, benchmark):
    assert (
        collect_sorted_by_id(
            decontaminate(documents(spark, EDGE_CASE_TEXTS[:9]), benchmark.limit(0)),
            "text",
        )
        == EDGE_CASE_TEXTS[:9]
    )


def test_benchmark_overlap_matches_duckdb(spark, sample_data):
    expected = run_duckdb_query("benchmark_overlap_counts", sample_data / "sf0.001")
    assert any(expected["n_hit"].to_pylist())
    assert_same_rows(
        queries.benchmark_overlap(spark, str(sample_data / "sf0.001")).drop("spans"),
        expected,
    )
