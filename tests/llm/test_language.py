from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest

from liftline.llm import queries
from liftline.llm.language import fit_language_model, identify_languages
from liftline.llm.lattice import MAX_WORD_BYTES, MIN_PROBABILITY, Lattice, PieceTrie
from liftline.llm.tokens import tokenizer_file
from liftline.runtime import literal_table
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_sorted_by_id, documents

TRIE = PieceTrie([b"ab", b"aba", b"ba", b"abab", b" a", b"bcd"])
WORDS = [b" abab", b"ababa", b"x", b"abcd", b"abc"]
SENTENCES = [
    (
        "en",
        "The children walked through the garden and talked about the weather.",
        "They walk with the other child",
    ),
    (
        "de",
        "Die Kinder gingen durch den Garten und sprachen über das Wetter.",
        "Das Kind ging über die Straße",
    ),
    ("ru", "Дети шли через сад и говорили о погоде.", "Они говорили о саде"),
    ("zh", "孩子们穿过花园，谈论着天气。", "花园的天气" * 30),
]


def segmentations(word):
    if not word:
        yield []
    for piece_id, piece in enumerate(TRIE.pieces):
        if word.startswith(piece):
            yield from ([piece_id, *rest] for rest in segmentations(word[len(piece) :]))


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [(doc_id, text, lang) for doc_id, (lang, text, _) in enumerate(SENTENCES)]
    rows += [(8, "unlabelled", None), (9, None, "xx")]
    return literal_table(spark, rows, "doc_id long, text string, lang string")


def test_forward_algorithm_sums_all_segmentations():
    models = np.random.default_rng(0).dirichlet(np.ones(len(TRIE.pieces)), 2)
    expected = [
        [sum(model[path].prod() for path in segmentations(word)) for model in models]
        for word in WORDS
    ]
    np.testing.assert_allclose(
        Lattice(pa.array(WORDS), TRIE).log_likelihoods(models.T), np.log(expected)
    )


def test_expected_counts_average_over_all_segmentations():
    model = np.random.default_rng(1).dirichlet(np.ones(len(TRIE.pieces)))
    counts = np.arange(1, len(WORDS) + 1)
    expected = np.zeros(len(model))
    for word, count in zip(WORDS, counts, strict=True):
        lattice_paths = list(segmentations(word))
        for path in lattice_paths:
            np.add.at(
                expected,
                path,
                count
                * model[path].prod()
                / sum(model[other].prod() for other in lattice_paths),
            )
    np.testing.assert_allclose(
        Lattice(pa.array(WORDS), TRIE).expected_counts(model, counts), expected
    )


def test_least_likely_word_does_not_underflow():
    log_likelihood = Lattice(pa.array([b"z" * MAX_WORD_BYTES]), TRIE).log_likelihoods(
        np.zeros((len(TRIE.pieces), 1))
    )
    assert log_likelihood.item() == pytest.approx(
        MAX_WORD_BYTES * math.log(MIN_PROBABILITY)
    )


def test_identifies_language_of_unseen_and_edge_case_texts(spark, labelled):
    model = fit_language_model(labelled, tokenizer_file(queries.LANGUAGE_VOCABULARY))
    mostly_german = SENTENCES[0][1] * 50 + SENTENCES[1][1] * 200
    texts = [*(unseen for _, _, unseen in SENTENCES), mostly_german, *EDGE_CASE_TEXTS]
    results = collect_sorted_by_id(
        identify_languages(documents(spark, texts), model), "language"
    )
    assert [result["lang"] for result in results[:5]] == ["en", "de", "ru", "zh", "de"]
    for text, result in zip(texts, results, strict=True):
        assert result["lang"] in (
            model.languages if any(map(str.isalpha, text or "")) else ["und"]
        )
        assert 0 <= result["score"] <= 1


def test_held_out_accuracy(spark, corpus_dir):
    ground_truth = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    predictions = queries.document_languages(spark, corpus_dir).join(
        ground_truth, "doc_id"
    )
    held_out = predictions.where("held_out").select("lang", "lang_pred").toPandas()
    assert len(held_out) > 100
    assert (held_out["lang"] == held_out["lang_pred"]).mean() > 0.98
