from __future__ import annotations

import re
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from liftline.llm import queries
from liftline.llm.quality_neighbours import (
    fit_quality_model,
    filter_by_quality,
    score_quality,
    term_frequencies,
)
from liftline.llm.quality_rules import LabelModel, apply_quality_rules, prose_rules
from liftline.runtime import literal_table
from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    junk,
    prose,
    run_duckdb_query,
)

MIXED_QUALITY_TEXTS = [junk(seed) if seed < 40 else prose(seed) for seed in range(200)]


@pytest.fixture(scope="module")
def model(spark):
    labels_df = literal_table(
        spark,
        [(seed, int(seed >= 40)) for seed in range(200)],
        "doc_id long, quality int",
    )
    return fit_quality_model(documents(spark, MIXED_QUALITY_TEXTS), labels_df)


def reference_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\n\x0b\x0c\r")]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_batched_knn_scores_match_brute_force(spark, model):
    texts = [
        f"{prose(seed, seed % 90 + 1)} {junk(seed)[: seed % 300]}"
        for seed in range(1000, 1700)
    ]
    expected = []
    for text in texts:
        embedding = (
            next(term_frequencies(pa.array([text])))[0].astype(float) @ model.projection
        )
        similarities = model.vectors @ embedding / np.linalg.norm(embedding)
        nearest = np.argsort(-similarities)[: model.voting.neighbours]
        expected.append(
            np.average(
                model.is_good[nearest],
                weights=similarities[nearest] ** model.voting.sharpness,
            )
        )
    assert any(0.1 < score < 0.9 for score in expected)
    scored_df = score_quality(documents(spark, texts).coalesce(1), model)
    np.testing.assert_allclose(
        collect_sorted_by_id(scored_df, "quality_score"), expected
    )


def test_filter_keeps_unseen_prose_and_drops_junk_and_blank_texts(spark, model):
    good_texts = [*map(prose, range(500, 520)), EDGE_CASE_TEXTS[-1]]
    texts = [*good_texts, *map(junk, range(500, 520)), *EDGE_CASE_TEXTS[:3]]
    assert (
        collect_sorted_by_id(filter_by_quality(documents(spark, texts), model), "text")
        == good_texts
    )


def test_model_without_labels_rejects_only_blank_texts(spark):
    docs_df = documents(spark, [prose(1), junk(1), None])
    model = fit_quality_model(
        docs_df, literal_table(spark, [], "doc_id long, quality int")
    )
    assert collect_sorted_by_id(score_quality(docs_df, model), "quality_score") == [
        0.5,
        0.5,
        0,
    ]


def test_classifier_held_out_accuracy(spark, corpus_dir):
    labels_df = spark.read.parquet(f"{corpus_dir}/labels.parquet")
    held_out_pdf = (
        queries.quality_scores(spark, corpus_dir)
        .where("held_out")
        .join(labels_df, "doc_id")
        .toPandas()
    )
    false_positive_rate, true_positive_rate = held_out_pdf.groupby("quality")[
        "predicted"
    ].mean()
    assert false_positive_rate < 0.1
    assert true_positive_rate > 0.98


def test_text_counts_match_reference(spark):
    rng = Random(0)
    repetitive_texts = [
        " ".join(rng.choices(["a", "b", "a\n", "B"], [6, 3, 1, 1], k=size % 40))
        for size in range(200)
    ]
    texts = [*EDGE_CASE_TEXTS, *MIXED_QUALITY_TEXTS[30:50], *repetitive_texts]
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    actual = (
        apply_quality_rules(documents(spark, texts))[0]
        .orderBy("doc_id")
        .select(*count_cols)
        .collect()
    )
    assert actual == [reference_counts(text or "") for text in texts]


def test_label_model_recovers_rule_accuracies_without_labels(spark):
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.75, 0.65, 0.5])
    true_labels = np.where(rng.random((20_000, 1)) < 0.7, 1, -1)
    votes = np.where(
        rng.random((20_000, 5)) < accuracies, true_labels, -true_labels
    ) * (rng.random((20_000, 5)) < 0.7)
    rules = {name: F.col(name) for name in "abcde"}
    model = LabelModel.fit(
        spark.createDataFrame(pa.table(list(votes.T), list(rules))), rules
    )
    assert [model.prior, *model.accuracies.values()] == pytest.approx(
        [0.7, *accuracies], abs=0.02
    )

    conflicting_df = literal_table(
        spark, [(1, 0, -1, -1, -1)], "a int, b int, c int, d int, e int"
    )
    p_good = 0.7 * 0.95 * 0.25 * 0.35
    p_bad = 0.3 * 0.05 * 0.75 * 0.65
    assert conflicting_df.select(model.posterior(rules)).first()[0] == pytest.approx(
        p_good / (p_good + p_bad), abs=0.03
    )


def test_single_negative_vote_does_not_drop_good_text(spark):
    repeated_lines_text = prose(7, 300).replace("\n", "\nSo it is.\n")
    result_df, _ = apply_quality_rules(
        documents(
            spark, [*MIXED_QUALITY_TEXTS, repeated_lines_text, None, "Too short."]
        )
    )
    assert (
        collect_sorted_by_id(
            result_df.withColumn("vote", prose_rules()["repeated_lines"]), "vote"
        )[200]
        == -1
    )
    assert (
        collect_sorted_by_id(result_df, "kept")
        == [False] * 40 + [True] * 161 + [False] * 2
    )


def test_rule_query_matches_reference_sql_and_labels(spark, corpus_dir):
    result_df = queries.rule_verdicts(spark, corpus_dir)
    assert_same_rows(
        result_df.drop("kept", "probability"),
        run_duckdb_query("text_counts", corpus_dir),
    )
    labelled_pdf = (
        result_df.where("NOT base_failed")
        .join(spark.read.parquet(f"{corpus_dir}/labels.parquet"), "doc_id")
        .toPandas()
    )
    false_positive_rate, true_positive_rate = labelled_pdf.groupby("quality")[
        "kept"
    ].mean()
    assert false_positive_rate < 0.1
    assert true_positive_rate > 0.98
