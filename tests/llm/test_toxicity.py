"""The insults in these tests are made up."""

from __future__ import annotations

import re
from itertools import product
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from liftline.llm import queries
from liftline.llm.chain_crf import ChainCrf, TokenFeatures, forward_backward
from liftline.llm.samples import Sample
from liftline.llm.text import split_lowercase_words
from liftline.llm.toxicity import (
    ToxicityModel,
    fit_toxicity_from_spans,
    fit_toxicity_model,
    score_toxicity,
)
from liftline.runtime import literal_table
from tests.helpers import reference_roc_auc
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_sorted_by_id, documents, prose

INSULTS = ("grobnik", "zwarfle", "blögger")


def make_toxic_text(seed):
    rng, words = Random(seed), prose(seed).split(" ")
    for insult in rng.choices(INSULTS, k=3):
        words.insert(rng.randrange(len(words)), insult)
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        make_toxic_text(seed) if seed % 5 == 0 else prose(seed) for seed in range(300)
    ]
    labels = [
        *((seed, int(seed % 5 == 0)) for seed in range(300)),
        (1, None),
        (None, 1),
        (2, 7),
        (999, 1),
    ]
    return fit_toxicity_model(
        documents(spark, texts), literal_table(spark, labels, "doc_id long, toxic int")
    )


@pytest.mark.parametrize("lengths", [[1], [2], [9], [3, 1, 4, 2]])
def test_forward_backward_marginals_match_brute_force(lengths):
    has_previous = np.concatenate([np.arange(length) > 0 for length in lengths])
    scores = np.random.default_rng(0).normal(0, 2, len(has_previous))
    coupling = 1.3
    paths = np.array(list(product((0, 1), repeat=len(scores))))
    pairs = paths[:, :-1] * paths[:, 1:] * has_previous[1:]
    weights = np.exp(paths @ scores + coupling * pairs.sum(axis=1))
    unary_marginals, pairwise_marginals = forward_backward(
        scores, coupling, has_previous
    )
    np.testing.assert_allclose(unary_marginals, weights @ paths / weights.sum())
    np.testing.assert_allclose(pairwise_marginals, weights @ pairs / weights.sum())


def test_crf_transitions_resolve_ambiguous_token_from_context():
    neutral, insult, ambiguous = 0, 1, 2
    words = np.tile([neutral, insult, ambiguous, neutral, ambiguous, neutral], 200)
    tags = np.tile([False, True, True, False, False, False], 200)
    tokens = TokenFeatures(words[None, :], np.arange(len(words)) % 6 > 0)
    assert (
        (ChainCrf.train(tokens, tags, n_buckets=3).marginals(tokens)[0] > 0.5) == tags
    ).all()


def test_span_offsets_match_toxic_words(spark, model):
    text = f"İé 😀 {prose(1000, 40)} “GROBNIK, Blögger” {prose(1001, 40)} zwarfle"
    [result] = collect_sorted_by_id(
        score_toxicity(documents(spark, [text]), model), "toxicity"
    )
    assert [text[span["start"] : span["end"]] for span in result["spans"]] == [
        "GROBNIK, Blögger",
        "zwarfle",
    ]
    assert result["score"] > 0.9


def test_clean_and_edge_case_texts_score_low(spark, model):
    results = collect_sorted_by_id(
        score_toxicity(
            documents(spark, [*EDGE_CASE_TEXTS, *map(prose, range(1000, 1050))]), model
        ),
        "toxicity",
    )
    assert [result["score"] for result in results[:3]] == [0, 0, 0]
    assert all(0 <= result["score"] < 0.5 and not result["spans"] for result in results)


def test_explicit_token_labels_override_derived_labels():
    texts = pa.array(
        [make_toxic_text(seed) if seed % 2 else prose(seed) for seed in range(60)]
    )
    tags = np.array(split_lowercase_words(texts).strings().to_pylist()) == b"grobnik"
    model = ToxicityModel.train(
        Sample(texts, np.tile(["0", "1"], 30), np.ones(60)), tags=tags
    )
    assert model.predict(pa.array(["grobnik and zwarfle"])).field(
        "spans"
    ).to_pylist() == [[{"start": 0, "end": 7}]]


def test_fit_from_spans_learns_only_annotated_words(spark):
    texts = [
        f"É😀 {make_toxic_text(seed) if seed % 2 else prose(seed)}"
        for seed in range(80)
    ]
    rows = [
        (text, [match.span() for match in re.finditer("blögger|zwarf", text)])
        for text in texts
    ]
    annotated_df = literal_table(
        spark, rows, "text string, spans array<struct<start: int, end: int>>"
    )
    test_texts = pa.array(["grobnik and zwarfle", prose(1000)])
    toxic_result, clean_result = (
        fit_toxicity_from_spans(annotated_df).predict(test_texts).to_pylist()
    )
    assert toxic_result["spans"] == [{"start": 12, "end": 19}]
    assert clean_result["score"] < 0.5 < toxic_result["score"]
    assert (
        max(
            fit_toxicity_from_spans(annotated_df.limit(0))
            .predict(test_texts)
            .field("score")
            .to_pylist()
        )
        < 0.5
    )


def test_held_out_accuracy(spark, sample_data):
    """About 6% of the held-out texts labelled toxic contain no toxic word, which limits the achievable recall."""
    data_dir = str(sample_data / "sf0.1")
    labels_df = spark.read.parquet(f"{data_dir}/labels.parquet")
    held_out_pdf = (
        queries.toxicity_scores(spark, data_dir)
        .where("held_out")
        .join(labels_df, "doc_id")
        .toPandas()
    )
    assert reference_roc_auc(held_out_pdf["score"], held_out_pdf["toxic"]) > 0.95
    false_positive_rate, true_positive_rate = held_out_pdf.groupby("toxic")[
        "predicted"
    ].mean()
    assert false_positive_rate < 0.01
    assert true_positive_rate > 0.9
