"""Bitmap traversal of the top levels of many trees for a batch of binned rows, using one bit per row and node."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

# Deeper levels have so many nodes that a per-row split lookup is faster.
BIT_LEVELS = 7


def _build_node_order() -> np.ndarray:
    levels = [np.array([1])]
    while len(levels) < BIT_LEVELS:
        levels.append(np.concatenate([2 * levels[-1], 2 * levels[-1] + 1]))
    return np.concatenate(levels)


NODE_ORDER = _build_node_order()


class SplitBitmaps:
    """One bitmap per feature and bin, marking the rows in higher bins. ``bin_counts`` is the number of bins per feature."""

    def __init__(self, bins: np.ndarray, bin_counts: Sequence[int]) -> None:
        masks = (
            feature_bins > np.arange(n_bins, dtype=np.uint8)[:, None]
            for feature_bins, n_bins in zip(bins, bin_counts, strict=True)
        )
        self._bits = np.concatenate([np.packbits(mask, axis=1) for mask in masks])
        self._size = bins.shape[1]
        self._first = np.cumsum(bin_counts) - bin_counts
        self._last = np.cumsum(bin_counts) - 1

    def top_nodes(
        self, split_features: np.ndarray, split_bins: np.ndarray, depth: int
    ) -> np.ndarray:
        """Return each row's uint8 node id at ``depth`` (at most ``BIT_LEVELS``), given splits indexed by node id."""
        ordered_features = split_features[order := NODE_ORDER[: 2**depth - 1]]
        bitmap_indices = np.minimum(
            self._first[ordered_features] + split_bins[order],
            self._last[ordered_features],
        )
        node_ids = np.ones(self._size, np.uint8)
        node_bitmaps = np.empty((2**depth, self._bits.shape[1]), np.uint8)
        node_bitmaps[0] = 0xFF
        for n_nodes in (2**level for level in range(depth)):
            left = node_bitmaps[:n_nodes]
            right = node_bitmaps[n_nodes : 2 * n_nodes]
            self._bits.take(
                bitmap_indices[n_nodes - 1 : 2 * n_nodes - 1],
                axis=0,
                out=right,
                mode="wrap",
            )
            right &= left
            left ^= right
            node_ids += node_ids
            node_ids += np.unpackbits(np.bitwise_or.reduce(right), count=self._size)
        return node_ids
