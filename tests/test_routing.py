"""Test vectorized tree routing against row-by-row traversal."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from liftline.models.answer_bits import SplitBitmaps
from liftline.models.binned import MOST_LEVELS, NO_SPLIT, Tree
from liftline.models.trees import SPLITS_SCHEMA, LeafRouter

FEATURES, N_BINS = ["a", "b", "c"], 8
BINS = np.random.default_rng(0).integers(0, N_BINS, (len(FEATURES), 300), np.uint8)


def build_unbalanced_tree(depth):
    rng = np.random.default_rng(depth)
    tree = Tree(0, depth)
    for node in range(1, 2**depth):
        if node == 1 or (tree.cut[node // 2] != NO_SPLIT and rng.random() < 0.85):
            tree.feature[node], tree.cut[node] = rng.integers(
                len(FEATURES)
            ), rng.integers(N_BINS - 1)
    return tree


def find_leaf(tree, row):
    node = 1
    while node < 2 ** tree.depth and tree.cut[node] != NO_SPLIT:
        node = 2 * node + int(row[tree.feature[node]] > tree.cut[node])
    return node


@pytest.mark.parametrize(
    "answers", [None, SplitBitmaps(BINS, [N_BINS] * len(FEATURES))]
)
@pytest.mark.parametrize("depth", [0, 1, 4, 5, 7, 8, MOST_LEVELS])
def test_binned_routing_matches_traversal_and_node_ids_fit_in_two_bytes(depth, answers):
    tree = build_unbalanced_tree(depth)
    row_indices = np.arange(0, BINS.shape[1], 2)
    nodes = tree.descend(BINS, depth, row_indices, answers)
    leaves = [find_leaf(tree, row) for row in BINS.T[row_indices]]
    assert nodes.tolist() == [
        leaf << (depth + 1 - leaf.bit_length()) for leaf in leaves
    ]
    assert nodes.itemsize <= 2


@pytest.mark.parametrize("depth", [0, 1, 3, 4, 5, MOST_LEVELS])
def test_leaf_router_matches_traversal(depth):
    tree = build_unbalanced_tree(depth)
    rules = tree.rules([np.arange(N_BINS)] * len(FEATURES)).items()
    splits = [
        dict(zip(SPLITS_SCHEMA.names, (0, node, FEATURES[i], threshold), strict=True))
        for node, (i, threshold) in rules
    ]
    router = LeafRouter(pa.Table.from_pylist(splits, SPLITS_SCHEMA), FEATURES, [0])
    [leaf_indices] = router.route(BINS.astype(float))
    assert [router.leaves[leaf][1] for leaf in leaf_indices] == [
        find_leaf(tree, row) for row in BINS.T
    ]
