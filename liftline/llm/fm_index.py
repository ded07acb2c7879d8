"""An FM-index (Ferragina and Manzini, 2000) over a sequence of integer symbols, with batched phrase search."""

from __future__ import annotations

import numpy as np

from liftline.llm.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
)


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start offsets of all suffixes in sorted order. ``symbols`` must end with a unique zero sentinel.

    Uses prefix doubling: suffixes are first sorted by as many symbols as fit in one integer, then only the ties are
    re-sorted, doubling the prefix length each round.
    """
    size = len(symbols)
    bits_per_symbol = max(int(symbols.max()).bit_length(), 1)
    prefix_length = 63 // bits_per_symbol
    padded = np.pad(symbols, (0, prefix_length))
    keys = np.zeros(size, np.int64)
    for offset in range(prefix_length):
        keys <<= bits_per_symbol
        keys |= padded[offset : offset + size]

    order = np.arange(size)
    ranks = np.empty(size, np.int64)
    tied = np.arange(size)
    while len(tied):
        key_order = np.argsort(keys)
        starts = order[tied[key_order]]
        keys = keys[key_order]
        is_group_start = np.append(True, keys[1:] != keys[:-1])
        order[tied], ranks[starts] = starts, np.maximum.accumulate(
            tied * is_group_start
        )
        still_tied = np.flatnonzero(
            ~(is_group_start & np.append(is_group_start[1:], True))
        )
        tied = tied[still_tied]
        starts = starts[still_tied]
        keys = ranks[starts] * size + ranks[starts + prefix_length]
        prefix_length *= 2
    return order


class RankBitVector:
    """A bit vector with constant-time rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self.blocks = np.pad(packed, (0, 8 - len(packed) % 8)).view("<i8")
        self.ones_before = lengths_to_offsets(
            np.bitwise_count(self.blocks.view(np.uint64))
        )
        self.zeros = len(bits) - int(self.ones_before[-1])

    def get(self, positions: np.ndarray) -> np.ndarray:
        return (self.blocks[positions >> 6] >> (positions & 63)) & 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        block_indices = positions >> 6
        return self.ones_before[block_indices] + np.bitwise_count(
            self.blocks[block_indices] & ~(-1 << (positions & 63))
        )

    def descend(self, positions: np.ndarray, bits: np.ndarray) -> np.ndarray:
        """Map positions to the next level following ``bits``, with zeros stably partitioned before ones."""
        ranks = self.rank(positions)
        return np.where(bits, self.zeros + ranks, positions - ranks)


class WaveletTree:
    """A wavelet tree stored as one bit vector per level (a wavelet matrix), least significant bit first.

    After the last level the symbols are stably sorted. Descending from a position along a symbol's bits therefore gives
    the count of smaller symbols plus that symbol's rank at the position, which is the LF mapping of an FM-index.
    """

    def __init__(self, symbols: np.ndarray):
        self.levels = []
        for level in range(int(symbols.max()).bit_length()):
            bits = (symbols & (1 << level)) != 0
            self.levels.append(RankBitVector(bits))
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])

    def sorted_rank(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Count all smaller symbols plus equal ones before each position. ``symbols`` defaults to those stored there."""
        for level, vector in enumerate(self.levels):
            positions = vector.descend(
                positions,
                vector.get(positions) if symbols is None else (symbols >> level) & 1,
            )
        return positions


class FMIndex:
    """The Burrows-Wheeler transform of positive ``symbols``, stored in a wavelet tree, with a sampled suffix array."""

    def __init__(self, symbols: np.ndarray, sample_every: int = 16):
        text = np.append(symbols, 0).astype(np.int32)
        suffixes = suffix_array(text)
        is_sampled = suffixes % sample_every == 0
        self.size = len(text)
        self.largest = int(text.max())
        self.transform = WaveletTree(text[suffixes - 1])
        self.sampled = RankBitVector(is_sampled)
        self.samples = suffixes[is_sampled]

    def _backward_search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return the suffix array range that matches each phrase."""
        unknown_before = lengths_to_offsets((symbols <= 0) | (symbols > self.largest))
        active = np.flatnonzero(
            (unknown_before[starts + lengths] == unknown_before[starts]) & (lengths > 0)
        )
        ranges = np.zeros((2, len(starts)), np.int64)
        remaining = lengths.copy()
        ranges[1, active] = self.size
        while len(active):
            remaining[active] -= 1
            ranges[:, active] = self.transform.sorted_rank(
                ranges[:, active], symbols[starts[active] + remaining[active]]
            )
            active = active[
                (ranges[0, active] < ranges[1, active]) & (remaining[active] > 0)
            ]
        return ranges

    def _locate(self, rows: np.ndarray) -> np.ndarray:
        """Resolve suffix array rows to text positions by applying the LF mapping until a sampled row is reached."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        steps = 0
        while len(rows):
            is_sampled = self.sampled.get(rows) == 1
            positions[pending[is_sampled]] = (
                self.samples[self.sampled.rank(rows[is_sampled])] + steps
            )
            rows = self.transform.sorted_rank(rows[~is_sampled])
            pending = pending[~is_sampled]
            steps = steps + 1
        return positions

    def find(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the phrase index and position of every match of the phrases ``symbols[start : start + length]``."""
        lower, upper = self._backward_search(symbols, starts, lengths)
        return lengths_to_segment_ids(upper - lower), self._locate(
            concat_ranges(lower, upper - lower)
        )
