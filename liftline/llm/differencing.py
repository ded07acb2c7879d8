"""Multiway number partitioning using the largest differencing method of Karmarkar and Karp (1982)."""

from __future__ import annotations

import math
from heapq import heapify, heappop, heappush

import numpy as np


def assign_balanced_windows(sizes: np.ndarray, n_windows: int) -> np.ndarray:
    """Return a window id for each item, balancing the load across at most ``n_windows`` windows.

    Each item starts as a partial partition with that item in one window and the other windows empty. The two most
    imbalanced partitions are merged, pairing the heaviest windows of one with the lightest of the other, until one
    remains. A partition stores only its non-empty windows, in a heap, so merge cost scales with the smaller side.
    """
    parents = np.arange(len(sizes))
    partitions = [
        (-size, item, size, [(size, item)]) for item, size in enumerate(sizes.tolist())
    ]
    heapify(partitions)
    while len(partitions) > 1:
        (_, partition_id, max_load, larger), (_, _, other_max_load, smaller) = heappop(
            partitions
        ), heappop(partitions)
        if len(larger) < len(smaller):
            larger, smaller, max_load = smaller, larger, other_max_load
        smaller.sort(reverse=True)
        for i in range(n_windows - len(larger), len(smaller)):
            (load, item), (lightest_load, lightest_item) = smaller[i], heappop(larger)
            smaller[i], parents[item] = (
                load + lightest_load,
                lightest_item,
            ), lightest_item
        for window in smaller:
            heappush(larger, window)
        max_load = max(max_load, max(smaller)[0])
        min_load = larger[0][0] if len(larger) == n_windows else 0
        heappush(partitions, (min_load - max_load, partition_id, max_load, larger))
    while not np.array_equal(grandparents := parents[parents], parents):
        parents = grandparents
    return np.unique(parents, return_inverse=True)[1]


def pack_windows(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Pack items into balanced windows of at most ``capacity`` and return each item's zero-based window id.

    No item may exceed ``capacity``. The window count starts at a lower bound. On overflow it grows by enough to hold
    the excess, with a minimum step that doubles each time to limit the number of attempts.
    """
    if len(sizes) and sizes.max() > capacity:
        raise ValueError(
            f"An item of size {sizes.max()} does not fit a window of {capacity}"
        )
    n_windows = max(
        math.ceil(sizes.sum() / capacity), int((2 * sizes > capacity).sum()), 1
    )
    min_step = 1
    while True:
        window_ids = assign_balanced_windows(sizes, n_windows)
        overflow = np.maximum(np.bincount(window_ids, sizes) - capacity, 0).sum()
        if not overflow:
            return window_ids
        n_windows = n_windows + max(math.ceil(overflow / capacity), min_step)
        min_step = 2 * min_step
