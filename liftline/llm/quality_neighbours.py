"""Document quality scoring with k-nearest neighbours (k-NN) in a latent semantic space.

A bounded sample of labelled texts is converted to TF-IDF vectors, reduced with truncated SVD, and broadcast. Documents
are projected into the same space in batches and compared with every labelled vector (exact search). Each document's
score is a similarity-weighted vote of its nearest neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftline.llm.arrays import to_struct_array, iter_batch_slices
from liftline.llm.frames import SLICE_BYTES, annotate, unique_column_name
from liftline.llm.samples import Sample, SampleLimit, binary_sample
from liftline.llm.text import (
    NOT_SPACE,
    Words,
    hash_to_bucket,
    split_lowercase_words,
    combine_hashes,
    split_words,
)

WORD_BITS, SHAPE_BITS = 11, 9
# Word n-gram sizes for which repeats within a document are counted as features.
REPEAT_NGRAM_SIZES = (2, 3, 4)
N_TERMS = (1 << WORD_BITS) + (1 << SHAPE_BITS)
BLOCK_ROWS = 512
MIN_SCORE = 0.3


@dataclass(frozen=True)
class NeighbourVoting:
    """k-NN settings: labelled sample size, number of latent dimensions, and number of neighbours.

    Each vote is weighted by cosine similarity raised to the power ``sharpness``, so that a few close neighbours
    outweigh many distant ones.
    """

    sample: SampleLimit = SampleLimit(rows=5000, chars=16_000_000)
    dimensions: int = 48
    neighbours: int = 7
    sharpness: float = 8.0


def _byte_shape(value: int) -> int:
    character = chr(value) if value < 128 else "a"
    if character.isalpha():
        return ord("A" if character.isupper() else "a")
    return ord("0" if character.isdigit() else character)


_SHAPES = np.array([_byte_shape(value) for value in range(256)], np.uint64)


def _counts(
    doc_indices: np.ndarray, hashes: np.ndarray, bits: int, n_docs: int
) -> np.ndarray:
    return np.bincount(
        (doc_indices << bits) + hash_to_bucket(hashes, bits), minlength=n_docs << bits
    ).reshape(n_docs, -1)


def _count_style_features(tokens: Words) -> np.ndarray:
    """Count token shapes (case and punctuation at both ends), consecutive duplicate tokens, and repeated n-grams."""
    data = tokens.texts.data
    doc_indices = tokens.owners()
    n_docs = len(tokens.counts)
    hashes = tokens.hashes()
    first = tokens.starts
    second_last = np.maximum(tokens.ends - 2, tokens.starts)
    last = tokens.ends - 1
    shapes = (
        _SHAPES[data[first]] << 16
        | _SHAPES[data[second_last]] << 8
        | _SHAPES[data[last]]
    )
    shapes[1:][(hashes[1:] == hashes[:-1]) & (doc_indices[1:] == doc_indices[:-1])] = 0
    counts = _counts(doc_indices, combine_hashes(shapes, 0), SHAPE_BITS, n_docs)
    ngrams = hashes
    for size in REPEAT_NGRAM_SIZES:
        ngrams = combine_hashes(ngrams[:-1], hashes[size - 1 :])
        ngram_docs = doc_indices[size - 1 :]
        keys = np.sort(
            (ngram_docs << 40 | hash_to_bucket(ngrams, 40))[
                ngram_docs == doc_indices[: len(ngram_docs)]
            ]
        )
        counts[:, size] += np.bincount(
            keys[1:][keys[1:] == keys[:-1]] >> 40, minlength=n_docs
        )
    return counts


def term_frequencies(texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield square-root-scaled counts of hashed word and style features, one batch of texts at a time."""
    for rows in iter_batch_slices(
        pc.binary_length(texts).fill_null(0).to_numpy(), SLICE_BYTES, BLOCK_ROWS
    ):
        words = split_lowercase_words(texts[rows])
        word_counts = _counts(
            words.owners(), words.hashes(), WORD_BITS, len(words.counts)
        )
        yield np.sqrt(
            np.hstack(
                [
                    word_counts,
                    _count_style_features(split_words(texts[rows], NOT_SPACE)),
                ]
            ),
            dtype=np.float32,
        )


def _normalize_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def _top_singular_vectors(
    matrix: np.ndarray, n_components: int, seed: int
) -> np.ndarray:
    """Compute the top right singular vectors by randomised subspace iteration (Halko, Martinsson and Tropp, 2011)."""
    basis = np.random.default_rng(seed).standard_normal(
        (matrix.shape[1], n_components + 16), np.float32
    )
    for _ in range(4):
        basis = np.linalg.qr(matrix.T @ (matrix @ basis)).Q
    return (
        basis @ np.linalg.svd(matrix @ basis, full_matrices=False).Vh[:n_components].T
    )


@dataclass(frozen=True)
class QualityModel:
    """k-NN model holding the projection from term frequencies to the latent space, and the labelled unit vectors."""

    projection: np.ndarray
    vectors: np.ndarray
    is_good: np.ndarray
    voting: NeighbourVoting

    @classmethod
    def train(
        cls, sample: Sample, config: NeighbourVoting = NeighbourVoting()
    ) -> QualityModel:
        tf = np.vstack(
            [np.zeros((0, N_TERMS), np.float32), *term_frequencies(sample.texts)]
        )
        idf = 1 + np.log(
            (1 + len(tf)) / (1 + np.count_nonzero(tf, axis=0)), dtype=np.float32
        )
        components = _top_singular_vectors(
            _normalize_rows(tf * idf), config.dimensions, config.sample.seed
        )
        projection = idf[:, None] * components
        return cls(
            projection, _normalize_rows(tf @ projection), sample.labels == "1", config
        )

    def _vote(self, tf: np.ndarray) -> np.ndarray:
        """Compute weighted k-NN scores. Ties with the k-th neighbour are included, so sample order has no effect."""
        if not len(self.vectors):
            return np.where(tf.any(axis=1), 0.5, 0.0)
        similarities = (
            _normalize_rows(tf.astype(np.float64) @ self.projection) @ self.vectors.T
        )
        kth = -min(self.voting.neighbours, len(self.vectors))
        cutoffs = np.maximum(
            np.partition(similarities, kth, axis=1)[:, kth] - 1e-12, 1e-12
        )
        rows, neighbours = np.nonzero(similarities >= cutoffs[:, None])
        weights = similarities[rows, neighbours] ** self.voting.sharpness
        positive, total = (
            np.bincount(rows, w, len(tf))
            for w in (weights * self.is_good[neighbours], weights)
        )
        return np.divide(
            positive, total, out=np.where(tf.any(axis=1), 0.5, 0.0), where=total > 0
        )

    def predict(self, texts: pa.Array) -> pa.StructArray:
        return to_struct_array(
            score=np.concatenate([self._vote(tf) for tf in term_frequencies(texts)])
        )


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    config: NeighbourVoting = NeighbourVoting(),
    label_col: str = "quality",
    id_col: str = "doc_id",
    text_col: str = "text",
) -> QualityModel:
    """Fit on a bounded sample of the documents labelled 0 or 1 in ``labels``; other label values are ignored."""
    return QualityModel.train(
        binary_sample(documents, labels, label_col, config.sample, id_col, text_col),
        config,
    )


def score_quality(
    documents: DataFrame,
    model: QualityModel,
    text_col: str = "text",
    output_col: str = "quality_score",
) -> DataFrame:
    """Add a score column: the similarity-weighted fraction of each full text's nearest neighbours labelled as good.

    Null or blank text scores 0. Other text scores 0.5 if it has no similar labelled examples or the sample was empty.
    """
    scored = annotate(documents, text_col, output_col, "score double", model.predict)
    return scored.withColumn(output_col, F.col(output_col)["score"])


def filter_by_quality(
    documents: DataFrame,
    model: QualityModel,
    min_score: float = MIN_SCORE,
    text_col: str = "text",
) -> DataFrame:
    """Return rows scoring at least ``min_score``, unchanged. Null or blank text scores 0; duplicates score the same."""
    score_col = unique_column_name(documents, "score")
    return (
        score_quality(documents, model, text_col, score_col)
        .where(F.col(score_col) >= min_score)
        .drop(score_col)
    )
