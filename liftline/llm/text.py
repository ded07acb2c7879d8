"""Text batches stored as one byte buffer, with words as byte ranges, to avoid allocating a Python object per word."""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from liftline.llm.arrays import lengths_to_segment_ids, find_true_runs

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)


def byte_class(pattern: bytes) -> bytes:
    """Build a translation table that maps bytes matching ``pattern`` to 1 and all others to 0."""
    return bytes(
        re.fullmatch(pattern, bytes([value])) is not None for value in range(256)
    )


NOT_SPACE = byte_class(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = byte_class(rb"[0-9A-Za-z\x80-\xFF]")
ALPHABETIC = byte_class(rb"[A-Za-z\x80-\xFF]")


def combine_hashes(first: np.ndarray, second: np.ndarray | int) -> np.ndarray:
    """Compute a 64-bit hash of an ordered pair, for feature hashing."""
    mixed = first * _HASH_MULTIPLIER
    return ((mixed ^ (mixed >> 32)) + second) * _HASH_MULTIPLIER


def hash_to_bucket(hashes: np.ndarray, bits: int) -> np.ndarray:
    return (hashes >> (64 - bits)).view(np.int64)


@dataclass(frozen=True)
class Texts:
    """Newline-terminated UTF-8 texts. Text ``i`` starts at ``bounds[i]``; nulls are treated as empty."""

    raw: bytes
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Texts:
        lines = pc.binary_join_element_wise(
            texts.cast(pa.string()).fill_null(""), "", "\n"
        )
        if not len(lines):
            return cls(b"", np.zeros(1, np.int64))
        bounds = np.frombuffer(lines.buffers()[1], np.int32, len(lines) + 1).astype(
            np.int64
        )
        return cls(lines.buffers()[2][: bounds[-1]].to_pybytes(), bounds)

    def __len__(self) -> int:
        return len(self.bounds) - 1

    @property
    def data(self) -> np.ndarray:
        return np.frombuffer(self.raw, np.uint8)

    def where(self, byte_table: bytes) -> np.ndarray:
        """Return a mask of the bytes in the given ``byte_class``."""
        return np.frombuffer(self.raw.translate(byte_table), bool)

    def words(self, word_mask: np.ndarray) -> Words:
        starts, ends = find_true_runs(word_mask)
        return Words(self, starts, ends, np.searchsorted(starts, self.bounds))

    def code_points(
        self, text_ids: np.ndarray, *positions: np.ndarray
    ) -> list[np.ndarray]:
        """Convert byte positions in the batch to code point offsets within the texts indexed by ``text_ids``."""
        continuations = np.flatnonzero(self.data & 0xC0 == 0x80)
        text_starts, *batch_offsets = (
            pos - np.searchsorted(continuations, pos)
            for pos in (self.bounds[text_ids], *positions)
        )
        return [offsets - text_starts for offsets in batch_offsets]


@dataclass(frozen=True)
class Words:
    """Words as byte ranges of ``texts``. The words of text ``i`` have indices ``bounds[i] .. bounds[i + 1] - 1``."""

    texts: Texts
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def lengths(self) -> np.ndarray:
        return self.ends - self.starts

    def owners(self) -> np.ndarray:
        return lengths_to_segment_ids(self.counts)

    def strings(self) -> pa.Array:
        offsets = np.append(
            np.column_stack([self.starts, self.ends]), len(self.texts.raw)
        )
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.texts.raw)]
        words_and_gaps = pa.Array.from_buffers(
            pa.large_binary(), 2 * len(self), buffers
        )
        return words_and_gaps.take(np.arange(0, 2 * len(self), 2))

    def outer_bytes(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's first and last eight bytes (the whole word if shorter) as little-endian integers."""
        windows = np.ndarray(
            len(self.texts.raw) + 1, "<u8", self.texts.raw + bytes(8), strides=1
        )
        sizes = np.minimum(self.lengths, 8)
        masks = _LOW_BYTE_MASKS[sizes]
        return windows[self.starts] & masks, windows[self.ends - sizes] & masks

    def hashes(self) -> np.ndarray:
        """Compute a feature hash of each word's length, prefix and suffix. Not suitable for equality checks."""
        prefixes, suffixes = self.outer_bytes()
        return combine_hashes(
            combine_hashes(prefixes, suffixes), self.lengths.view(np.uint64)
        )


def split_words(texts: pa.Array, byte_table: bytes) -> Words:
    """Split texts into maximal runs of bytes in the given ``byte_class``."""
    batch = Texts.of(texts)
    return batch.words(batch.where(byte_table))


def split_lowercase_words(texts: pa.Array, byte_table: bytes = ALPHANUMERIC) -> Words:
    """Split texts into lowercase words, also breaking on punctuation in U+0080-00BF, U+2000-203F and U+3000-303F.

    Lowercasing maps code points one-to-one, so code point offsets remain valid for the original texts.
    """
    batch = Texts.of(pc.utf8_lower(texts))
    data = batch.data
    word_mask = batch.where(byte_table).copy()
    lead_positions = np.flatnonzero(data >= 0xC2)
    latin_punct = lead_positions[data[lead_positions] == 0xC2]
    general_punct = lead_positions[
        (data[lead_positions] | 1 == 0xE3) & (data[lead_positions + 1] == 0x80)
    ]
    word_mask[
        np.concatenate(
            [
                latin_punct,
                latin_punct + 1,
                general_punct,
                general_punct + 1,
                general_punct + 2,
            ]
        )
    ] = False
    return batch.words(word_mask)
