"""Licence detection: classify each paragraph by licence family, then confirm the prediction by template matching.

The classifier is a multinomial logistic regression on binary word unigram and bigram features. Both the model and its
input are sparse: only n-grams from licence text have weights, and ordinary paragraphs contain few of them. Licence
families are trained on augmented notices, and the ``unknown`` class on corpus paragraphs and hard negatives.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import pairwise, product
from random import Random
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from liftline.llm.arrays import to_list_array, to_struct_array, softmax
from liftline.llm.frames import annotate
from liftline.llm.license_notices import (
    NOTICE_SUFFIXES,
    HARD_NEGATIVES,
    NOTICE_PREFIXES,
    PROPRIETARY,
    TEMPLATES,
)
from liftline.llm.samples import SampleLimit, uniform_sample
from liftline.llm.text import Words, split_lowercase_words, combine_hashes

UNKNOWN = "unknown"
# Range of line widths, in bytes, at which editors and email clients hard-wrap text.
NARROWEST_WRAP, WIDEST_WRAP = 40, 120
_SCHEMA = """
    family string, probability double,
    notices array<struct<family: string, start: long, end: long, probability: double, similarity: double,
                         confirmed: boolean>>
"""


@dataclass(frozen=True)
class LicenseTrainingConfig:
    """Training settings: corpus and paragraph sample sizes, synthetic notices per family, and optimiser steps.

    A prediction is confirmed if the paragraph contains at least ``min_similarity`` of the bigrams in one of the
    predicted family's templates.
    """

    sample: SampleLimit = SampleLimit(rows=1000, chars=3_000_000)
    paragraphs: int = 5000
    notices_per_family: int = 300
    steps: int = 150
    min_similarity: float = 0.7
    seed: int = 42


def _paragraph_ends(words: Words) -> np.ndarray:
    """Return the word offset of each line break, excluding hard wraps within a sentence."""
    data = words.texts.data
    newlines = np.flatnonzero(data == ord("\n"))
    ends = np.searchsorted(words.starts, newlines)
    widths = np.diff(newlines, prepend=-1) - 1
    is_wrapped = (
        (np.diff(ends, prepend=0) > 0)
        & (widths >= NARROWEST_WRAP)
        & (widths <= WIDEST_WRAP)
    )
    is_wrapped[np.searchsorted(newlines, words.texts.bounds[1:] - 1)] = False
    candidates = np.flatnonzero(is_wrapped)
    is_wrapped[candidates] = ~np.isin(
        data[words.ends[ends[candidates] - 1]], list(b".!?")
    )
    return ends[~is_wrapped]


class _Paragraphs(NamedTuple):
    """Lines containing words, with hard wraps merged. Paragraph ``i`` spans words ``bounds[i]:bounds[i + 1]``."""

    words: Words
    hashes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | Sequence[str]) -> _Paragraphs:
        words = split_lowercase_words(
            texts if isinstance(texts, pa.Array) else pa.array(texts, pa.string())
        )
        return cls(words, words.hashes(), np.union1d(0, _paragraph_ends(words)))

    @property
    def count(self) -> int:
        return len(self.bounds) - 1

    def ngrams(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the paragraph index and hash of every unigram and bigram."""
        rows = np.repeat(np.arange(self.count), np.diff(self.bounds))
        same_row = rows[1:] == rows[:-1]
        return np.append(rows, rows[1:][same_row]), np.append(
            self.hashes, combine_hashes(self.hashes[:-1], self.hashes[1:])[same_row]
        )

    def word_pairs(self, row: int) -> frozenset[tuple[int, int]]:
        return frozenset(
            pairwise(self.hashes[self.bounds[row] : self.bounds[row + 1]].tolist())
        )


class _NgramPresenceMatrix(NamedTuple):
    """Sparse binary matrix in COO format, with one row per paragraph and one column per vocabulary n-gram."""

    rows: np.ndarray
    columns: np.ndarray
    shape: tuple[int, int]

    @classmethod
    def of(cls, paragraphs: _Paragraphs, vocabulary: pd.Index) -> _NgramPresenceMatrix:
        rows, hashes = paragraphs.ngrams()
        columns = vocabulary.get_indexer(hashes)
        in_vocab = np.flatnonzero(columns >= 0)
        flat_indices = pd.unique(rows[in_vocab] * len(vocabulary) + columns[in_vocab])
        return cls(
            *np.divmod(flat_indices, len(vocabulary)),
            (paragraphs.count, len(vocabulary)),
        )

    def transposed(self) -> _NgramPresenceMatrix:
        return _NgramPresenceMatrix(self.columns, self.rows, self.shape[::-1])

    def times(self, dense: np.ndarray) -> np.ndarray:
        return np.column_stack(
            [
                np.bincount(self.rows, column[self.columns], self.shape[0])
                for column in dense.T
            ]
        )


@dataclass(frozen=True)
class LicenseModel:
    """Licence family classifier, where class 0 is ``unknown``.

    ``weights`` is indexed by (n-gram, class), and ``templates`` holds the template bigram sets for each class.
    """

    families: list[str]
    templates: list[list[frozenset[tuple[int, int]]]]
    min_similarity: float
    vocabulary: pd.Index
    weights: np.ndarray
    biases: np.ndarray

    def scores(self, paragraphs: _Paragraphs) -> np.ndarray:
        return (
            _NgramPresenceMatrix.of(paragraphs, self.vocabulary).times(self.weights)
            + self.biases
        )

    def similarity(self, bigrams: frozenset[tuple[int, int]], family_id: int) -> float:
        """Return the highest fraction of template bigrams found in ``bigrams``, across the family's templates."""
        return max(
            len(template & bigrams) / len(template)
            for template in self.templates[family_id]
        )

    def predict(self, texts: pa.Array) -> pa.StructArray:
        paragraphs = _Paragraphs.of(texts)
        words = paragraphs.words
        probs = softmax(self.scores(paragraphs))
        paragraph_docs = (
            np.searchsorted(words.bounds, paragraphs.bounds[:-1], "right") - 1
        )
        rows = np.flatnonzero(probs.argmax(axis=1))
        classes = probs[rows].argmax(axis=1)
        notice_probs = probs[rows].max(axis=1)
        notice_docs = paragraph_docs[rows]
        similarity = np.array(
            list(map(self.similarity, map(paragraphs.word_pairs, rows), classes))
        )
        confirmed = similarity >= self.min_similarity
        byte_starts = words.starts[paragraphs.bounds[rows]]
        byte_ends = words.ends[paragraphs.bounds[rows + 1] - 1]
        start, end = words.texts.code_points(notice_docs, byte_starts, byte_ends)

        doc_classes = np.zeros(len(texts), np.int64)
        doc_probs = np.ones(len(texts))
        np.minimum.at(doc_probs, paragraph_docs, probs[:, 0])
        grants_license = np.array(self.families)[classes] != PROPRIETARY
        for idx in sorted(
            np.flatnonzero(confirmed),
            key=lambda i: (grants_license[i], notice_probs[i], -i),
        ):
            doc_classes[notice_docs[idx]], doc_probs[notice_docs[idx]] = (
                classes[idx],
                notice_probs[idx],
            )
        family_names = pa.array(self.families)
        match_fields = {
            "probability": notice_probs,
            "similarity": similarity,
            "confirmed": confirmed,
        }
        flat_notices = to_struct_array(
            family=family_names.take(classes), start=start, end=end, **match_fields
        )
        notices = to_list_array(flat_notices, notice_docs, len(texts))
        return to_struct_array(
            family=family_names.take(doc_classes),
            probability=doc_probs,
            notices=notices,
        )


def _augment_notice(
    template: str, corpus_paragraphs: Sequence[str], rng: Random
) -> str:
    """Augment a notice by randomly dropping a word, adding a prefix or suffix, and embedding it in corpus text."""
    words = template.split()
    if len(words) > 6 and rng.random() < 0.5:
        del words[rng.randrange(len(words))]
    prefix, suffix = (
        rng.choice(choices) if rng.random() < 0.6 else ""
        for choices in (NOTICE_PREFIXES, NOTICE_SUFFIXES)
    )
    context = (
        rng.choices(corpus_paragraphs, k=2)
        if corpus_paragraphs and rng.random() < 0.25
        else ["", ""]
    )
    return " ".join([context[0], prefix, *words, suffix, context[1]])


def _fit(
    model: LicenseModel, paragraphs: _Paragraphs, labels: np.ndarray, steps: int
) -> LicenseModel:
    """Minimise cross-entropy with a small L2 penalty using full-batch AdaGrad."""
    features = _NgramPresenceMatrix.of(paragraphs, model.vocabulary)
    targets = np.eye(len(model.families))[labels]
    params = np.vstack([model.weights, model.biases])
    squared_grad_sum = np.ones_like(params)
    for _ in range(steps):
        errors = softmax(features.times(params[:-1]) + params[-1]) - targets
        gradient = np.vstack(
            [
                features.transposed().times(errors) + 0.05 * params[:-1],
                errors.sum(axis=0),
            ]
        )
        squared_grad_sum += gradient**2
        params -= gradient / np.sqrt(squared_grad_sum)
    return replace(model, weights=params[:-1], biases=params[-1])


def _calibrate(
    model: LicenseModel, paragraphs: _Paragraphs, labels: np.ndarray
) -> LicenseModel:
    """Grid-search the temperature and ``unknown`` bias offset to maximise the likelihood of held-out examples."""
    logits = model.scores(paragraphs)
    is_unknown = np.arange(len(model.families)) == 0

    def log_likelihood(params: tuple[float, float]) -> float:
        probs = softmax(logits / params[0] + params[1] * is_unknown)
        return np.log(probs[np.arange(len(labels)), labels] + 1e-12).sum()

    temperature, offset = max(
        product(np.geomspace(0.5, 2, 9), np.linspace(-3, 3, 13)), key=log_likelihood
    )
    return replace(
        model,
        weights=model.weights / temperature,
        biases=model.biases / temperature + offset * is_unknown,
    )


def _init_model(
    templates: Mapping[str, Sequence[str]], min_similarity: float
) -> LicenseModel:
    bigrams = [
        [paras.word_pairs(i) for i in range(paras.count)]
        for paras in map(_Paragraphs.of, templates.values())
    ]
    if not bigrams or not all(
        family_bigrams and all(family_bigrams) for family_bigrams in bigrams
    ):
        raise ValueError(
            "Every family needs templates, and every template at least two words"
        )
    vocab_texts = [
        *(text for texts in templates.values() for text in texts),
        *NOTICE_PREFIXES,
        *NOTICE_SUFFIXES,
        *HARD_NEGATIVES,
    ]
    vocabulary = pd.Index(np.unique(_Paragraphs.of(vocab_texts).ngrams()[1]))
    families = [UNKNOWN, *templates]
    weights = np.zeros((len(vocabulary), len(families)))
    return LicenseModel(
        families,
        [[], *bigrams],
        min_similarity,
        vocabulary,
        weights,
        np.zeros(len(families)),
    )


def train_license_model(
    texts: Sequence[str],
    templates: Mapping[str, Sequence[str]],
    config: LicenseTrainingConfig,
) -> LicenseModel:
    """Train on 75% of the examples and calibrate on the rest. Notices in ``texts`` are excluded from the negatives."""
    model, rng = _init_model(templates, config.min_similarity), Random(config.seed)
    corpus = _Paragraphs.of(texts)
    family_ids = range(1, len(model.families))
    words, negatives = corpus.words, []
    for row in rng.sample(range(corpus.count), min(corpus.count, config.paragraphs)):
        bigrams = corpus.word_pairs(row)
        if all(
            model.similarity(bigrams, family_id) < config.min_similarity
            for family_id in family_ids
        ):
            first = corpus.bounds[row]
            last = corpus.bounds[row + 1] - 1
            negatives.append(
                words.texts.raw[words.starts[first] : words.ends[last]]
                .decode()
                .replace("\n", " ")
            )

    examples = [(text, 0) for text in negatives]
    for family_id, family_templates in enumerate(
        [(*HARD_NEGATIVES, *NOTICE_PREFIXES), *templates.values()]
    ):
        sampled = rng.choices(
            family_templates, k=config.notices_per_family * (1 if family_id else 4)
        )
        augmented = [_augment_notice(template, negatives, rng) for template in sampled]
        if family_id and PROPRIETARY in templates:
            augmented += [
                f"{rng.choice(templates[PROPRIETARY])}. {notice}"
                for notice in augmented[::4]
            ]
        examples += [(notice, family_id) for notice in augmented]
    rng.shuffle(examples)
    lines, labels = zip(*examples, strict=True)
    n_holdout = len(examples) // 4
    model = _fit(
        model,
        _Paragraphs.of(lines[n_holdout:]),
        np.array(labels[n_holdout:]),
        config.steps,
    )
    return _calibrate(
        model, _Paragraphs.of(lines[:n_holdout]), np.array(labels[:n_holdout])
    )


def fit_license_model(
    documents: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    config: LicenseTrainingConfig = LicenseTrainingConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> LicenseModel:
    """Fit a classifier for the families in ``templates``, with a bounded corpus sample (may be empty) as negatives."""
    texts = uniform_sample(documents, config.sample, id_col, text_col).to_pylist()
    return train_license_model(texts, templates, config)


def scan_licenses(
    documents: DataFrame,
    model: LicenseModel,
    text_col: str = "text",
    output_col: str = "license",
) -> DataFrame:
    """Add a struct column with each document's licence ``family``, its ``probability``, and all ``notices``.

    A paragraph is a single line, or several hard-wrapped lines. ``notices`` lists the paragraphs not classified as
    ``unknown``, each with its code point offsets (first word to last), its template ``similarity``, and a ``confirmed``
    flag that is set when the similarity meets the threshold.

    ``family`` comes from the most probable confirmed notice, with ties going to the earliest. "All rights reserved"
    applies only if no licence is granted. If no notice is confirmed, ``family`` is ``unknown`` and ``probability`` is
    the minimum probability of that class across paragraphs, or 1 for null or empty text.
    """
    return annotate(documents, text_col, output_col, _SCHEMA, model.predict)
