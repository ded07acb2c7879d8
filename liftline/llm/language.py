"""Language identification using unigram models over a fixed public subword vocabulary.

Each language has its own piece probabilities, learned by expectation-maximisation (EM). A text is scored by summing
over all of its segmentations, which avoids the bias of a single tokenisation towards some languages.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from liftline.llm.arrays import (
    lengths_to_offsets,
    to_struct_array,
    softmax,
    concat_ranges,
)
from liftline.llm.frames import annotate
from liftline.llm.lattice import MAX_WORD_BYTES, Lattice, PieceTrie, read_pieces
from liftline.llm.samples import Sample, SampleLimit, labelled_sample
from liftline.llm.text import ALPHABETIC, Words, split_lowercase_words

UNDETERMINED = "und"
_WORDS_AT_ONCE, _LANGUAGES_AT_ONCE = 1 << 16, 8


@dataclass(frozen=True)
class LanguageTrainingConfig:
    """Training settings: sample limit (split evenly across languages), EM iterations and additive smoothing."""

    sample: SampleLimit = SampleLimit(rows=20_000, chars=12_000_000)
    iterations: int = 6
    smoothing: float = 0.01


def _distinct_words(texts: pa.Array) -> tuple[Words, np.ndarray, pa.Array]:
    """Tokenise and dictionary-encode ``texts``, returning the words, their ids and the bytes of each distinct word.

    Distinct words are prefixed with a space, the vocabulary's word-start marker. A run of letters that is too long for
    the lattice is split into several words.
    """
    runs = split_lowercase_words(texts, ALPHABETIC)
    max_bytes = MAX_WORD_BYTES - 1
    chunk_counts = -(-runs.lengths // max_bytes)
    starts = (
        runs.starts.repeat(chunk_counts) + concat_ranges(0, chunk_counts) * max_bytes
    )
    ends = np.minimum(starts + max_bytes, runs.ends.repeat(chunk_counts))
    words = Words(
        runs.texts, starts, ends, lengths_to_offsets(chunk_counts)[runs.bounds]
    )
    encoded = words.strings().cast(pa.binary()).dictionary_encode()
    return (
        words,
        encoded.indices.to_numpy(),
        pc.binary_join_element_wise(b" ", encoded.dictionary, b""),
    )


def _estimate_piece_probabilities(
    texts: pa.Array, trie: PieceTrie, config: LanguageTrainingConfig
) -> np.ndarray:
    _, word_ids, distinct = _distinct_words(texts)
    lattice = Lattice(distinct, trie)
    word_counts = np.bincount(word_ids)
    probabilities = np.full(len(trie.pieces), 1 / len(trie.pieces))
    for _ in range(config.iterations):
        counts = lattice.expected_counts(probabilities, word_counts) + config.smoothing
        probabilities = counts / counts.sum()
    return probabilities


@dataclass(frozen=True)
class LanguageModel:
    """Per-language unigram models. ``probabilities`` is indexed by (language, piece), with languages sorted."""

    trie: PieceTrie
    languages: list[str]
    probabilities: np.ndarray

    @classmethod
    def train(
        cls,
        sample: Sample,
        trie: PieceTrie,
        config: LanguageTrainingConfig = LanguageTrainingConfig(),
    ) -> LanguageModel:
        languages = np.unique(sample.labels).tolist()
        rows = [
            _estimate_piece_probabilities(
                sample.texts.filter(sample.labels == lang), trie, config
            )
            for lang in languages
        ]
        return cls(trie, languages, np.array(rows, np.float32))

    def _word_log_likelihoods(self, words: pa.Array) -> np.ndarray:
        lattice = Lattice(words, self.trie)
        batches = np.split(
            self.probabilities,
            range(_LANGUAGES_AT_ONCE, len(self.languages), _LANGUAGES_AT_ONCE),
        )
        return np.hstack([lattice.log_likelihoods(batch.T) for batch in batches])

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return log-likelihoods by (text, language). Pieces never span words, so each distinct word is scored once."""
        words, word_ids, distinct = _distinct_words(texts)
        batches = (
            distinct.slice(start, _WORDS_AT_ONCE)
            for start in range(0, len(distinct) + 1, _WORDS_AT_ONCE)
        )
        word_scores = np.vstack(list(map(self._word_log_likelihoods, batches)))
        doc_indices = words.owners()
        return np.column_stack(
            [
                np.bincount(doc_indices, scores[word_ids], len(texts))
                for scores in word_scores.T
            ]
        )

    def predict(self, texts: pa.Array) -> pa.StructArray:
        if not self.languages:
            return to_struct_array(
                lang=[UNDETERMINED] * len(texts), score=np.zeros(len(texts))
            )
        posterior = softmax(self.log_likelihoods(texts))
        has_letter = pc.match_substring_regex(texts, r"\pL").fill_null(False)
        labels = pa.array(self.languages).take(posterior.argmax(axis=1))
        return to_struct_array(
            lang=pc.if_else(has_letter, labels, UNDETERMINED),
            score=posterior.max(axis=1) * has_letter,
        )


def fit_language_model(
    documents: DataFrame,
    vocabulary_path: str,
    config: LanguageTrainingConfig = LanguageTrainingConfig(),
    label_col: str = "lang",
    id_col: str = "doc_id",
    text_col: str = "text",
) -> LanguageModel:
    """Train a model on a bounded sample of the documents that have an id, a text and a language label."""
    sample = labelled_sample(
        documents, documents, label_col, config.sample, id_col, text_col
    )
    return LanguageModel.train(sample, PieceTrie(read_pieces(vocabulary_path)), config)


def identify_languages(
    documents: DataFrame,
    model: LanguageModel,
    text_col: str = "text",
    output_col: str = "language",
) -> DataFrame:
    """Add a struct column with each full text's most likely ``lang`` and its posterior ``score`` under a uniform prior.

    Ties are broken by language sort order. Null texts and texts without letters get ``und`` with score 0, as do all
    texts if the model has no languages.
    """
    return annotate(
        documents, text_col, output_col, "lang string, score double", model.predict
    )
