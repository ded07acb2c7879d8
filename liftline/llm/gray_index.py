"""A hierarchical index for Hamming distance search over 64-bit codes in Gray order (based on Tang et al., 2015).

Adjacent codes in Gray order have many bits in common. Each tree node stores the bits shared by all codes in its
subtree as a mask and a pattern. A search accumulates the Hamming distance over the bits newly fixed at each level, and
prunes a subtree as soon as the distance exceeds the threshold.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

FAN_OUT = 4
PAIR_BATCH_SIZE = 1 << 14
ALL_BITS = np.uint64(2**64 - 1)


def gray_rank(code: Column) -> Column:
    """Return a code's rank in the reflected Gray sequence, minus 2**63 so it sorts correctly as a signed long."""
    for shift in (1, 2, 4, 8, 16, 32):
        code = code.bitwiseXOR(F.shiftrightunsigned(code, shift))
    return code.bitwiseXOR(F.lit(-(2**63)))


class _Level(NamedTuple):
    masks: np.ndarray
    patterns: np.ndarray

    def parents(self) -> _Level:
        group_starts = np.arange(0, len(self.masks), FAN_OUT)
        shared_ones = np.bitwise_and.reduceat(self.masks & self.patterns, group_starts)
        shared_zeros = np.bitwise_and.reduceat(
            self.masks & ~self.patterns, group_starts
        )
        return _Level(shared_ones | shared_zeros, shared_ones)


class _CandidatePairs(NamedTuple):
    """Node pairs not yet pruned, with a mask of the bits compared so far and the Hamming distance over those bits."""

    left: np.ndarray
    right: np.ndarray
    compared: np.ndarray
    differences: np.ndarray

    def take(self, rows: np.ndarray | slice) -> _CandidatePairs:
        return _CandidatePairs(*(values[rows] for values in self))

    def children(self) -> _CandidatePairs:
        left_child, right_child = np.divmod(np.arange(FAN_OUT**2), FAN_OUT)
        return _CandidatePairs(
            (self.left[:, None] * FAN_OUT + left_child).ravel(),
            (self.right[:, None] * FAN_OUT + right_child).ravel(),
            self.compared.repeat(FAN_OUT**2),
            self.differences.repeat(FAN_OUT**2),
        )


class GrayIndex:
    """A tree over one or more entries: full codes or, when ``masks`` is given, the roots of other indexes."""

    def __init__(self, patterns: np.ndarray, masks: np.ndarray | None = None):
        self.levels = [
            _Level(
                np.full(len(patterns), ALL_BITS) if masks is None else masks, patterns
            )
        ]
        while len(self.levels[-1].masks) > 1:
            self.levels.append(self.levels[-1].parents())

    @property
    def root(self) -> _Level:
        return self.levels[-1]

    def _level(self, height: int) -> _Level:
        return self.levels[min(height, len(self.levels) - 1)]

    def close_pairs(
        self, other: GrayIndex, max_distance: int, prefix_bits: int = 0
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield positions of entry pairs from this index and ``other`` within ``max_distance`` on their shared bits.

        Pairs must not differ in the leading ``prefix_bits``. A self-join yields each pair once, including each entry
        paired with itself. The search is depth-first in bounded batches, so dense clusters cost time but not memory.
        """
        suffix_mask = ALL_BITS >> np.uint64(prefix_bits)
        roots = _CandidatePairs(
            *(np.zeros(1, dtype) for dtype in (np.int64, np.int64, np.uint64, np.uint8))
        )
        stack = [(max(len(self.levels), len(other.levels)) - 1, roots)]
        while stack:
            height, parents = stack.pop()
            left = self._level(height)
            right = other._level(height)
            pairs = parents.children()
            in_bounds = (pairs.left < len(left.masks)) & (
                pairs.right < len(right.masks)
            )
            pairs = pairs.take(
                in_bounds & (pairs.left <= pairs.right) if other is self else in_bounds
            )

            shared_mask = left.masks[pairs.left] & right.masks[pairs.right]
            diff_bits = (
                (left.patterns[pairs.left] ^ right.patterns[pairs.right])
                & shared_mask
                & ~pairs.compared
            )
            pairs = pairs._replace(
                compared=shared_mask,
                differences=pairs.differences + np.bitwise_count(diff_bits),
            )
            pairs = pairs.take(
                (pairs.differences <= max_distance) & (diff_bits <= suffix_mask)
            )
            if height == 0:
                yield pairs.left, pairs.right
            else:
                for start in range(0, len(pairs.left), PAIR_BATCH_SIZE):
                    stack.append(
                        (height - 1, pairs.take(slice(start, start + PAIR_BATCH_SIZE)))
                    )
