"""Tabular representation of tree ensembles, and vectorised routing of units to leaves.

A *splits table* has one row (``tree_no``, ``node_no``, ``feature``, ``threshold``) per internal node. Node 1 is the
root; from node k, values less than or equal to the threshold go to node 2k and the rest to 2k + 1. A node without
a row is a leaf.
"""

from __future__ import annotations

from collections.abc import Container, Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.util import MLWritable
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from liftline.settings import MAX_MODEL_ROWS
from liftline.sources.files import temporary_folder

SPLITS_SCHEMA = pa.schema(
    {"tree_no": "int64", "node_no": "int64", "feature": "string", "threshold": "double"}
)
# Near the root, evaluating every split on whole columns is faster than looking up each row's split.
COLUMN_LEVELS = 4

Positions = np.ndarray | slice


def collect_model_table(df: DataFrame) -> pa.Table:
    """Collect a model table to the driver, raising ``ValueError`` if it exceeds ``MAX_MODEL_ROWS``."""
    table = df.limit(MAX_MODEL_ROWS + 1).toArrow()
    if table.num_rows > MAX_MODEL_ROWS:
        raise ValueError(
            f"A forest's table may have at most {MAX_MODEL_ROWS:,} rows; use fewer or shallower trees"
        )
    return table


def export_trees(
    spark: SparkSession,
    ensemble: MLWritable,
    features: Sequence[str],
    first_tree: int = 0,
) -> tuple[pa.Table, dict[tuple[int, int], float]]:
    """Save a Spark ML ensemble and read back its splits table and the prediction for each (tree, leaf)."""
    with temporary_folder(spark, "trees") as folder:
        ensemble.write().save(f"{folder}/model")
        nodes_df = spark.read.parquet(f"{folder}/model/data").select(
            "treeID", "nodeData.*"
        )
        nodes = {
            (node["treeID"], node["id"]): node
            for node in collect_model_table(nodes_df).to_pylist()
        }

    splits, predictions = [], {}
    stack = [(tree, 0, 1) for tree, node_id in sorted(nodes) if node_id == 0]
    while stack:
        tree, node_id, node_no = stack.pop()
        node, split = nodes[tree, node_id], nodes[tree, node_id]["split"]
        if node["leftChild"] < 0:
            predictions[first_tree + tree, node_no] = node["prediction"]
            continue
        row = (
            first_tree + tree,
            node_no,
            features[split["featureIndex"]],
            split["leftCategoriesOrThreshold"][0],
        )
        splits.append(dict(zip(SPLITS_SCHEMA.names, row, strict=True)))
        stack += [
            (tree, node["leftChild"], 2 * node_no),
            (tree, node["rightChild"], 2 * node_no + 1),
        ]
    return pa.Table.from_pylist(splits, SPLITS_SCHEMA), predictions


def as_matrix(columns: Iterable[pa.Array]) -> np.ndarray:
    """Stack Arrow columns into a NumPy matrix with one row per column."""
    return np.stack([column.to_numpy(zero_copy_only=False) for column in columns])


def as_doubles(names: Iterable[str]) -> list[Column]:
    return [F.col(name).cast("double") for name in names]


def take_flat(values: np.ndarray, indices: Positions) -> np.ndarray:
    """Select elements by flat index. Indices must be in range; wrap mode is cheaper than bounds checking."""
    return (
        values[indices]
        if isinstance(indices, slice)
        else values.take(indices, mode="wrap")
    )


def top_nodes(
    values: np.ndarray, top_splits: Sequence[tuple[int, float]]
) -> np.ndarray:
    """Return the node number (uint8) that each unit reaches after traversing a tree's top levels.

    ``top_splits`` holds the (feature, threshold) of nodes 1, 2, ... Each split is evaluated for all units, then the
    branches taken at earlier levels select the relevant mask using in-place bitwise operations.
    """
    nodes = np.ones(values.shape[1], np.uint8)
    branches = []
    for level in range(len(top_splits).bit_length()):
        masks = [
            values[feature] > threshold
            for feature, threshold in top_splits[2**level - 1 : 2 ** (level + 1) - 1]
        ]
        for branch in reversed(branches):
            for left, right in zip(masks[::2], masks[1::2], strict=True):
                right ^= left
                right &= branch
                left ^= right
            masks = masks[::2]
        branches.append(masks[0])
        nodes += nodes
        nodes += masks[0].view(np.uint8)
    return nodes


def _flatten_top_levels(
    tree: int,
    depth: int,
    slot_by_node: Mapping[tuple[int, int], int],
    slots: Sequence[tuple],
) -> tuple[list[tuple[int, float]], np.ndarray]:
    """Return a tree's top-level splits for ``top_nodes`` and a lookup from each resulting node to its slot.

    Leaves above ``depth`` are padded with splits that always go left.
    """
    top_splits = [(0, np.inf)] * (2**depth - 1)
    exit_slots = np.zeros(2 ** (depth + 1), np.intp)
    for node in range(1, len(exit_slots)):
        if (slot := slot_by_node.get((tree, node))) is not None:
            (feature, threshold, _, leaf), level = slots[slot], node.bit_length() - 1
            if leaf < 0 and level < depth:
                top_splits[node - 1] = feature, np.float64(threshold)
            else:
                exit_slots[node << (depth - level)] = slot
    return top_splits, exit_slots


class LeafRouter:
    """Routes a batch of units to their leaves in every tree, within a Spark task.

    Leaves are numbered 0, 1, ... across all trees, and ``leaves`` lists the (tree, node) of each. Root-only trees
    have no splits, so they must be listed in ``tree_numbers``.
    """

    def __init__(
        self,
        splits: pa.Table,
        features: Sequence[str],
        tree_numbers: Iterable[int] = (),
    ) -> None:
        split_by_node = {
            (row["tree_no"], row["node_no"]): row for row in splits.to_pylist()
        }
        depths = dict.fromkeys(
            sorted({tree for tree, _ in split_by_node}.union(tree_numbers)), 0
        )
        # Assign array slots in breadth-first order, so roots come first and siblings are adjacent.
        nodes, slots, self.leaves = [(tree, 1) for tree in depths], [], []
        while len(slots) < len(nodes):
            tree, node_no = nodes[len(slots)]
            if split := split_by_node.get((tree, node_no)):
                slots.append(
                    (
                        features.index(split["feature"]),
                        split["threshold"],
                        len(nodes),
                        -1,
                    )
                )
                nodes += [(tree, 2 * node_no), (tree, 2 * node_no + 1)]
                depths[tree] = node_no.bit_length()
            else:
                # A leaf points to itself with an infinite threshold, so further traversal steps are no-ops.
                slots.append((0, np.inf, len(slots), len(self.leaves)))
                self.leaves.append((tree, node_no))
        self._depths = depths
        top_slots = {
            node: slot
            for slot, node in enumerate(nodes)
            if node[1] < 2 ** (COLUMN_LEVELS + 1)
        }
        self._tops = {
            tree: _flatten_top_levels(tree, min(depth, COLUMN_LEVELS), top_slots, slots)
            for tree, depth in depths.items()
        }
        fields = (np.array([slot[field] for slot in slots]) for field in range(4))
        self._feature, self._threshold, self._left, self._leaf = fields

    def route(
        self, values: np.ndarray, trees: Container[int] | None = None
    ) -> Iterator[np.ndarray]:
        """Yield each tree's leaf numbers for a (features, units) matrix, optionally restricted to ``trees``."""
        n_units = values.shape[1]
        flat_values = values.ravel()
        unit_indices = np.arange(n_units)
        feature_offsets = self._feature * n_units
        for tree, depth in self._depths.items():
            if trees is None or tree in trees:
                top_splits, exit_slots = self._tops[tree]
                slots = take_flat(exit_slots, top_nodes(values, top_splits))
                for _ in range(COLUMN_LEVELS, depth):
                    value_indices = take_flat(feature_offsets, slots)
                    value_indices += unit_indices
                    goes_right = take_flat(flat_values, value_indices) > take_flat(
                        self._threshold, slots
                    )
                    slots = take_flat(self._left, slots)
                    slots += goes_right
                yield take_flat(self._leaf, slots)
