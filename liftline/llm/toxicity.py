"""Toxicity detection with a linear-chain CRF, whose token marginals give a document score and the toxic spans.

The CRF is trained on token labels. When only document labels are available, token labels come from weak supervision:
tokens in clean documents are clean, and a token in a toxic document is toxic if it, or its stem, is far more frequent
in toxic documents.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from liftline.llm.arrays import to_list_array, to_struct_array
from liftline.llm.chain_crf import ChainCrf, TokenFeatures
from liftline.llm.frames import annotate
from liftline.llm.samples import Sample, SampleLimit, binary_sample, span_sample
from liftline.llm.spans import merge_ranges, overlaps
from liftline.llm.text import (
    Words,
    hash_to_bucket,
    split_lowercase_words,
    combine_hashes,
)

FEATURE_BITS = 21
STEM_BYTES = (4, 5, 6, 7, 8)
# Ignore marginals below this threshold so that noise does not accumulate in long, clean documents.
NOISE_FLOOR = 0.02


@dataclass(frozen=True)
class ToxicityTrainingConfig:
    """Sample limit, weak-labelling thresholds and number of cross-validation folds for score calibration.

    A word or stem indicates toxicity if it occurs in at least ``min_texts`` toxic documents, at ``min_ratio`` or more
    times its rate in clean ones, and the log-likelihood ratio against equal rates is at least ``min_evidence``.
    """

    sample: SampleLimit = SampleLimit(rows=6000, chars=10_000_000)
    min_texts: int = 2
    min_ratio: float = 10.0
    min_evidence: float = 8.0
    folds: int = 3


def _feature_keys(words: Words) -> list[np.ndarray]:
    """Hash each word and its stems, so that inflected and compound forms share features."""
    prefixes = words.outer_bytes()[0]
    return [
        words.hashes(),
        *(
            combine_hashes(prefixes & np.uint64((1 << 8 * size) - 1), size)
            for size in STEM_BYTES
        ),
    ]


def _extract_token_features(words: Words) -> TokenFeatures:
    has_previous = np.ones(len(words) + 1, bool)
    has_previous[words.bounds] = False
    buckets = [
        hash_to_bucket(keys, FEATURE_BITS).astype(np.int32)
        for keys in _feature_keys(words)
    ]
    return TokenFeatures(np.stack(buckets), has_previous[:-1])


def _is_near_duplicate(
    words: Words, hashes: np.ndarray, n_permutations: int = 8
) -> np.ndarray:
    """Flag documents that share at least half of their word-trigram MinHashes with earlier documents."""
    trigrams = combine_hashes(
        combine_hashes(hashes, np.roll(hashes, -1)), np.roll(hashes, -2)
    )
    non_empty = words.counts > 0
    n_matches = np.zeros(len(non_empty))
    for seed in range(n_permutations):
        n_matches[non_empty] += pd.Index(
            np.minimum.reduceat(
                combine_hashes(trigrams, seed), words.bounds[:-1][non_empty]
            )
        ).duplicated()
    return 2 * n_matches >= n_permutations


def derive_tags(
    words: Words, is_toxic: np.ndarray, config: ToxicityTrainingConfig
) -> np.ndarray:
    """Derive token labels from document labels. Counts exclude near-duplicate documents and repeats within a document."""
    doc_indices = words.owners()
    keys = _feature_keys(words)
    in_toxic_doc = is_toxic[doc_indices]
    is_first = ~pd.Index(
        combine_hashes(keys[0], doc_indices.view(np.uint64))
    ).duplicated()
    is_first &= ~_is_near_duplicate(words, keys[0])[doc_indices]
    toxic_rows = np.flatnonzero(is_first & in_toxic_doc)
    clean_rows = np.flatnonzero(is_first & ~in_toxic_doc)
    base_rate = (len(toxic_rows) + 1) / (is_first.sum() + 2)
    tags = np.zeros(len(words), bool)
    for codes, uniques in map(pd.factorize, keys):
        n_toxic, n_clean = (
            np.bincount(codes[rows], minlength=len(uniques)) + 0.1
            for rows in (toxic_rows, clean_rows)
        )
        term_doc_pairs = pd.unique(
            codes[toxic_rows] * len(is_toxic) + doc_indices[toxic_rows]
        )
        doc_freq = np.bincount(
            term_doc_pairs // max(len(is_toxic), 1), minlength=len(uniques)
        )
        toxic_rate = n_toxic / (n_toxic + n_clean)
        llr = n_toxic * np.log(toxic_rate / base_rate) + n_clean * np.log(
            (1 - toxic_rate) / (1 - base_rate)
        )
        ratio = (n_toxic / base_rate) / (n_clean / (1 - base_rate))
        is_toxic_term = (
            (doc_freq >= config.min_texts)
            & (ratio >= config.min_ratio)
            & (llr >= config.min_evidence)
        )
        tags |= is_toxic_term[codes]
    return tags & in_toxic_doc


def _aggregate_marginals(marginals: np.ndarray, words: Words) -> np.ndarray:
    """Return per-document features: an intercept and the log-scaled total and per-token surprisal of all-clean tags."""
    surprisal = -np.log1p(-np.minimum(marginals, 1 - 1e-6)) * (marginals >= NOISE_FLOOR)
    total_surprisal = np.bincount(words.owners(), surprisal, len(words.counts))
    density = 100 * total_surprisal / (words.counts + 10)
    return np.column_stack(
        [np.ones(len(total_surprisal)), np.log1p(total_surprisal), np.log1p(density)]
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _fit_logistic(
    inputs: np.ndarray, targets: np.ndarray, weights: np.ndarray, ridge: float = 0.1
) -> np.ndarray:
    """Fit a logistic regression by Newton's method. The prior mean has a negative intercept and positive slopes."""
    prior = np.append(-4.0, np.ones(inputs.shape[1] - 1))
    coefficients = np.zeros_like(prior)
    for _ in range(30):
        probs = _sigmoid(inputs @ coefficients)
        gradient = inputs.T @ (weights * (probs - targets)) + ridge * (
            coefficients - prior
        )
        hessian = (inputs.T * weights * probs * (1 - probs)) @ inputs + ridge * np.eye(
            len(prior)
        )
        coefficients -= np.linalg.solve(hessian, gradient)
    return coefficients


@dataclass(frozen=True)
class ToxicityModel:
    """A CRF tagger and the logistic regression coefficients that map its aggregated marginals to a score."""

    crf: ChainCrf
    calibration: np.ndarray

    @classmethod
    def train(
        cls,
        sample: Sample,
        config: ToxicityTrainingConfig = ToxicityTrainingConfig(),
        tags: np.ndarray | None = None,
    ) -> ToxicityModel:
        """Train on ``tags``, one per word of ``split_lowercase_words(sample.texts)``, deriving them if omitted.

        The score is calibrated on out-of-fold marginals.
        """
        words = split_lowercase_words(sample.texts)
        is_toxic = sample.labels == "1"
        tags = derive_tags(words, is_toxic, config) if tags is None else tags
        tokens = _extract_token_features(words)
        folds = words.owners() % config.folds
        oof_marginals = np.zeros(len(words))
        for fold in range(config.folds):
            crf = ChainCrf.train(
                tokens.take(folds != fold), tags[folds != fold], 1 << FEATURE_BITS
            )
            oof_marginals[folds == fold] = crf.marginals(tokens.take(folds == fold))[0]
        calibration = _fit_logistic(
            _aggregate_marginals(oof_marginals, words), is_toxic, sample.weights
        )
        return cls(ChainCrf.train(tokens, tags, 1 << FEATURE_BITS), calibration)

    def predict(self, texts: pa.Array) -> pa.StructArray:
        words = split_lowercase_words(texts)
        marginals = self.crf.marginals(_extract_token_features(words))[0]
        score = _sigmoid(_aggregate_marginals(marginals, words) @ self.calibration) * (
            words.counts > 0
        )
        toxic_indices = np.flatnonzero(marginals >= 0.5)
        doc_indices, token_starts, token_ends = merge_ranges(
            np.searchsorted(words.bounds, toxic_indices, "right") - 1,
            toxic_indices,
            toxic_indices + 1,
        )
        start, end = words.texts.code_points(
            doc_indices, words.starts[token_starts], words.ends[token_ends - 1]
        )
        return to_struct_array(
            score=score,
            spans=to_list_array(
                to_struct_array(start=start, end=end), doc_indices, len(texts)
            ),
        )


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    config: ToxicityTrainingConfig = ToxicityTrainingConfig(),
    label_col: str = "toxic",
    id_col: str = "doc_id",
    text_col: str = "text",
) -> ToxicityModel:
    """Train on a bounded sample of the documents labelled 0 or 1 in ``labels``; other labels are ignored."""
    return ToxicityModel.train(
        binary_sample(documents, labels, label_col, config.sample, id_col, text_col),
        config,
    )


def fit_toxicity_from_spans(
    annotated_df: DataFrame,
    config: ToxicityTrainingConfig = ToxicityTrainingConfig(),
    text_col: str = "text",
    spans_col: str = "spans",
) -> ToxicityModel:
    """Train on a bounded ``span_sample`` of annotated documents. A token is toxic if it overlaps a span.

    An empty span list marks a document as clean, and a null list marks it as unannotated.
    """
    sample, spans = span_sample(annotated_df, config.sample, text_col, spans_col)
    toxic_spans = [
        (doc_index, span["start"], span["end"])
        for doc_index, doc_spans in enumerate(spans)
        for span in doc_spans
    ]
    words = split_lowercase_words(sample.texts)
    token_spans = [
        words.owners(),
        *words.texts.code_points(words.owners(), words.starts, words.ends),
    ]
    return ToxicityModel.train(
        sample,
        config,
        overlaps(token_spans, np.array(toxic_spans, np.int64).reshape(-1, 3).T),
    )


def score_toxicity(
    documents: DataFrame,
    model: ToxicityModel,
    text_col: str = "text",
    output_col: str = "toxicity",
) -> DataFrame:
    """Add a struct column with each document's toxicity probability (``score``) and toxic ``spans``.

    A span covers consecutive tokens with marginals of at least 0.5, as code point offsets with an exclusive end. Text
    that is null or has no words scores 0. A model trained without toxic examples gives every document a low score.
    """
    schema = "score double, spans array<struct<start: long, end: long>>"
    return annotate(documents, text_col, output_col, schema, model.predict)
