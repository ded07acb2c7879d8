"""Tokenization from a public ``tokenizers`` file, caching token ids per word when that gives identical results."""

from __future__ import annotations

import os
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from liftline.llm.arrays import lengths_to_offsets, concat_ranges
from liftline.llm.text import NOT_SPACE, Texts, Words, split_words

# Synthetic text covering the edge cases where per-word encoding could differ from whole-text encoding.
_PROBE_TEXT = " The cat's  Hat, isn't\tit.\n\nÜber e\u0301 \u0301x ΟΔΟΣ 3.14, U.s., (Yes)... 漢字\u00a0B <|endoftext|> "


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return a vocabulary file's path in ``directory`` (default: the ``TOKENIZER_DIR`` environment variable)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def _flatten(rows: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    return np.fromiter(chain.from_iterable(rows), np.uint32), np.fromiter(
        map(len, rows), np.int64, len(rows)
    )


def _split_normalized_words(texts: pa.Array) -> Words:
    """Split texts into words, lowercasing initials and splitting off a trailing full stop or comma after a letter."""
    words = split_words(texts, NOT_SPACE)
    data = words.texts.data.copy()
    data[words.starts[data[words.starts] - ord("A") < 26]] += ord("a") - ord("A")
    last_byte = data[words.ends - 1]
    prev_byte = data[words.ends - 2]
    punctuated = np.flatnonzero(
        ((last_byte == ord(".")) | (last_byte == ord(",")))
        & (prev_byte - ord("a") < 26)
    )
    split_points = words.ends[punctuated] - 1
    starts = np.insert(words.starts, punctuated + 1, split_points)
    ends = np.insert(words.ends, punctuated, split_points)
    return Words(
        Texts(data.tobytes(), words.texts.bounds),
        starts,
        ends,
        np.searchsorted(starts, words.texts.bounds),
    )


class TextEncoder:
    """Batch encoder equivalent to ``Tokenizer.encode(text, add_special_tokens=False)``.

    A tokenizer that lowercases, drops whitespace and separates letters from punctuation encodes a word the same way
    in any context. Such tokenizers are detected with a probe text, and the ids of about ``max_words`` words are cached,
    which makes encoding several times faster. Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str, max_words: int = 1 << 20):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._max_words = max_words
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known = pa.array([], pa.large_binary())
        self._ids, self._counts = _flatten([])
        self.by_word = self._encode_by_word(pa.array([_PROBE_TEXT]))[
            0
        ].tolist() == self._encode_whole(_PROBE_TEXT)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count per text. Nulls are treated as empty."""
        if self.by_word:
            return self._encode_by_word(texts)
        return _flatten([self._encode_whole(text or "") for text in texts.to_pylist()])

    def _encode_whole(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _remember(self, words: pa.Array) -> None:
        """Encode and cache ``words``. Plain lowercase words skip normalisation and pre-tokenization."""
        tokenize = self._tokenizer.model.tokenize
        ids, counts = _flatten(
            [
                (
                    [token.id for token in tokenize(word.decode())]
                    if word.isalpha() and word.islower()
                    else self._encode_whole(word.decode())
                )
                for word in words.to_pylist()
            ]
        )
        self._ids, self._counts = np.append(self._ids, ids), np.append(
            self._counts, counts
        )

    def _encode_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if len(self._known) > self._max_words:
            # Evict the newest entries, since the words seen first tend to be the most frequent.
            self._known, self._counts = (
                self._known[: self._max_words // 2],
                self._counts[: self._max_words // 2],
            )
            self._ids = self._ids[: self._counts.sum()]
        words = _split_normalized_words(texts)
        n_cached = len(self._known)
        dict_encoded = pa.concat_arrays(
            [self._known, words.strings()]
        ).dictionary_encode()
        self._known, indices = (
            dict_encoded.dictionary,
            dict_encoded.indices.to_numpy()[n_cached:],
        )
        self._remember(self._known[n_cached:])
        counts = self._counts[indices]
        return self._ids[
            concat_ranges(lengths_to_offsets(self._counts)[indices], counts)
        ], np.diff(lengths_to_offsets(counts)[words.bounds])
