"""Least-squares decision trees for large tables, cached by Spark as binned row blocks with one byte per feature.

Spark ML keeps several objects per row and tree and processes them one at a time, which is slow on millions of rows.
This module also runs one job per tree level: tasks aggregate their blocks by node, feature and bin, a shuffle merges
the histograms per tree, and only the best splits are collected. Only the smaller child of each split is aggregated;
its sibling is derived by histogram subtraction. A single shallow tree's histograms are small enough to collect.
"""

from __future__ import annotations

import gc
import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby, starmap
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, TaskContext
from pyspark.sql import Column, DataFrame

from liftline.functions.values import to_column
from liftline.models.answer_bits import BIT_LEVELS, SplitBitmaps
from liftline.models.trees import (
    COLUMN_LEVELS,
    Positions,
    as_matrix,
    take_flat,
    top_nodes,
)
from liftline.runtime import materialize, get_row_count

# Up to this many rows, Python task startup overhead cancels out the speedup from binning.
MOST_ROWS_UNBINNED = 200_000
MOST_BINS, MOST_LEVELS = 256, 12
# No bin index exceeds this value, so a node without a split routes all its rows left.
NO_SPLIT = MOST_BINS - 1
ROWS_PER_BLOCK = 32_768
MIN_ROWS_FOR_EDGES = 10_000
# Histogram cell budget per task and pass, assuming full trees. Remaining trees are grown in later passes.
CELLS_PER_PASS = 10_000_000
# Approximate fraction of a level's rows that fall in the smaller children.
LIGHTER_SHARE = 0.25
# Joint histograms of feature pairs are worthwhile when a task has at least this many rows per cell.
ROWS_PER_PAIR_CELL = 6
# A task builds ``SplitBitmaps`` only within these limits on total bins per tree and on memory.
BINS_PER_TREE, MOST_ANSWER_BYTES = 32, 128 * 2**20
# Up to this many tasks, collecting small partial sums is faster than merging them with a shuffle first.
MOST_TASKS_COLLECTED = 4
# Relative tolerance below which a difference in means is treated as rounding error.
MEAN_TOLERANCE = 1e-9
REUSED_BYTES = 30 * 2**20
MOST_OBJECTS_VISITED = 20_000
# Integer weights (low bits) and weighted labels (high bits) are packed into an int64, so one addition sums both.
WEIGHT_BITS = 32
ALL_ROWS = slice(None)
ROOT_LEVELS = ((np.array([1]), np.array([1])),)


def is_large(rows: DataFrame) -> bool:
    """Return whether the DataFrame is large enough to benefit from block-based training."""
    return get_row_count(rows) > MOST_ROWS_UNBINNED


def should_use_binning(rows: DataFrame, depth: int, bins: int) -> bool:
    """Return whether the table is large, bin indices fit in a byte, and one tree's histograms fit in a task."""
    return 0 < depth <= MOST_LEVELS and bins <= MOST_BINS and is_large(rows)


def _to_indices(rows: Positions, size: int) -> np.ndarray:
    return np.arange(size)[rows] if isinstance(rows, slice) else rows


class Block(NamedTuple):
    """Consecutive rows of a partition: ``bins`` indexed by (feature, row), numeric ``values`` and bit-packed ``flags``.

    Blocks are cached as plain tuples because executors may not have this library installed.
    """

    place: tuple[int, int]
    bins: np.ndarray
    values: tuple[np.ndarray, ...]
    flags: tuple[np.ndarray, ...]

    @property
    def size(self) -> int:
        return self.bins.shape[1]

    def part(self, rows: np.ndarray) -> Block:
        """Select the given rows' bins and values. Read flags and sample first, as both depend on row position."""
        values = tuple(take_flat(values, rows) for values in self.values)
        return Block(self.place, self.bins.take(rows, axis=1, mode="wrap"), values, ())

    def flag(self, index: int) -> np.ndarray:
        return np.unpackbits(self.flags[index], count=self.size).view(bool)

    def lots(self, seed: int, tree_no: int) -> np.ndarray:
        """Return a random uint16 per row, deterministic across tree levels and task retries."""
        bits = np.random.PCG64([seed % 2**64, tree_no, *self.place]).random_raw(
            self.size // 4 + 1
        )
        return bits.view(np.uint16)[: self.size]

    def drawn(self, seed: int, tree_no: int, fraction: float) -> np.ndarray:
        return self.lots(seed, tree_no) <= np.uint16(np.ceil(fraction * 2**16) - 1)


# Maps a block and tree ID to a mask or slice of training rows, plus the weights and weighted labels of all rows.
Examples = Callable[[Block, int], tuple[Positions, np.ndarray, np.ndarray]]
# Returns the weights and weighted labels of all rows in a block or block subset.
Targets = Callable[[Block], tuple[np.ndarray, np.ndarray]]
# Computes ``node_histograms`` from a tree's ``vars``, a list of its nodes and a task's cached blocks.
NodeSums = Callable[[Mapping[str, object], Sequence[int], Iterable[tuple]], np.ndarray]


@dataclass(frozen=True)
class Growth:
    """Tree hyperparameters: maximum depth, number of random candidate features per node, and minimum leaf size.

    Set ``whole_numbers`` only if weights and labels are small integers.
    """

    depth: int
    features_per_node: int
    seed: int
    min_leaf_size: int = 1
    whole_numbers: bool = False

    @property
    def counts_rows(self) -> bool:
        """Whether row counts are needed to enforce the leaf size or to detect empty bins despite rounding error."""
        return self.min_leaf_size > 1 or not self.whole_numbers

    def subtracts(self, n_features: int) -> bool:
        """Return whether histogram subtraction on all features is cheaper than aggregating every child's candidates."""
        return LIGHTER_SHARE * n_features < self.features_per_node

    def features_read(self, n_features: int) -> int:
        return n_features if self.subtracts(n_features) else self.features_per_node

    def terms(
        self, weights: np.ndarray, weighted_labels: np.ndarray
    ) -> list[np.ndarray]:
        """Return each row's histogram contributions. With ``counts_rows``, the last term is the row count."""
        if self.whole_numbers:
            terms = [
                (weighted_labels.astype(np.int64) << WEIGHT_BITS)
                + weights.astype(np.int64)
            ]
        else:
            terms = [weights.astype(float), weighted_labels.astype(float)]
        return [*terms, np.ones_like(terms[0])] if self.counts_rows else terms

    def totals(self, sums: np.ndarray) -> Sequence[np.ndarray]:
        """Unpack summed ``terms`` into weight sums, weighted label sums and optional row counts."""
        return (
            [sums[0] & (2**WEIGHT_BITS - 1), sums[0] >> WEIGHT_BITS, *sums[1:]]
            if self.whole_numbers
            else sums
        )


class Tree:
    """A tree as arrays indexed by node ID, where ``mean`` holds each node's mean label.

    Rows go right if their bin for ``feature`` exceeds ``cut``. A leaf above the last level propagates its mean to its
    left child, so all rows traverse the same number of levels.
    """

    def __init__(self, tree_no: int, depth: int) -> None:
        self.number, self.depth = tree_no, depth
        self.feature = np.zeros(2**depth, np.int32)
        self.cut = np.full(2**depth, NO_SPLIT, np.uint8)
        self.mean = np.zeros(2 ** (depth + 1))

    @classmethod
    def of(cls, fields: Mapping[str, object]) -> Tree:
        """Rebuild a tree from its ``vars``, which can be sent to executors without serializing this class."""
        tree = cls.__new__(cls)
        vars(tree).update(fields)
        return tree

    def rules(self, edges: Sequence[np.ndarray]) -> dict[int, tuple[int, float]]:
        """Return the feature index and threshold of each internal node."""
        internal = np.flatnonzero(self.cut != NO_SPLIT).tolist()
        return {
            node: (
                int(self.feature[node]),
                float(edges[self.feature[node]][self.cut[node]]),
            )
            for node in internal
        }

    def descend(
        self,
        bins: np.ndarray,
        n_levels: int,
        rows: Positions = ALL_ROWS,
        bitmaps: SplitBitmaps | None = None,
    ) -> np.ndarray:
        """Return the node each row reaches after ``n_levels`` levels, using a narrow integer dtype for speed."""
        if bitmaps:
            nodes = bitmaps.top_nodes(
                self.feature, self.cut, top_levels := min(n_levels, BIT_LEVELS)
            )
        else:
            top = slice(1, 2 ** (top_levels := min(n_levels, COLUMN_LEVELS)))
            nodes = top_nodes(
                bins, list(zip(self.feature[top].tolist(), self.cut[top], strict=True))
            )
        nodes = take_flat(nodes, rows)
        if n_levels > top_levels:
            size = bins.shape[1]
            nodes = nodes.astype(np.uint16)
            offsets = self.feature.astype(np.intp) * size
            row_indices = _to_indices(rows, size)
            for _ in range(top_levels, n_levels):
                current_nodes = nodes.astype(np.intp)
                flat_indices = take_flat(offsets, current_nodes)
                flat_indices += row_indices
                nodes += nodes
                nodes += (
                    take_flat(bins, flat_indices) > take_flat(self.cut, current_nodes)
                ).view(np.uint8)
        return nodes

    def predict(self, bins: np.ndarray) -> np.ndarray:
        return take_flat(self.mean, self.descend(bins, self.depth))


def assign_bins(values: np.ndarray, edges: Sequence[np.ndarray]) -> np.ndarray:
    """Convert a (feature, row) matrix to bin indices: the number of the feature's edges below each value."""
    return np.stack(
        [
            bounds.searchsorted(row).astype(np.uint8)
            for row, bounds in zip(values, edges, strict=True)
        ]
    )


def _compute_bin_edges(sample: np.ndarray, n_bins: int) -> np.ndarray:
    """Return approximately equal-frequency bin edges, placed midway between adjacent distinct values."""
    values, counts = np.unique(sample, return_counts=True)
    edge_indices = np.arange(len(values) - 1)
    if len(values) > n_bins:
        quantile_ranks = np.arange(1, n_bins) * len(sample) / n_bins
        edge_indices = np.unique(
            np.interp(quantile_ranks, counts.cumsum()[:-1], edge_indices)
            .round()
            .astype(int)
        )
    return values[edge_indices] / 2 + values[edge_indices + 1] / 2


def rebatch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Yield tables of up to ``ROWS_PER_BLOCK`` rows, independent of the session's Arrow batch size."""
    buffered = []
    for batch in batches:
        remaining = pa.Table.from_batches([*buffered, batch])
        while remaining.num_rows >= ROWS_PER_BLOCK:
            yield remaining.slice(0, ROWS_PER_BLOCK)
            remaining = remaining.slice(ROWS_PER_BLOCK)
        buffered = remaining.to_batches() if remaining.num_rows else []
    if buffered:
        yield pa.Table.from_batches(buffered)


def _pack_blocks(
    edges: Sequence[np.ndarray], n_values: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    n_numeric = len(edges) + n_values
    for block_no, chunk in enumerate(rebatch(batches)):
        matrix = as_matrix(chunk.columns[:n_numeric])
        if not np.isfinite(matrix).all():
            raise ValueError(
                "Features and labels must be finite, and a classifier's labels 0 or 1"
            )
        values = tuple(
            row.astype(np.int8) if np.isin(row, (-1, 0, 1)).all() else row
            for row in matrix[len(edges) :]
        )
        flags = tuple(
            np.packbits(flag.to_numpy()) for flag in chunk.columns[n_numeric:]
        )
        block = Block(
            (TaskContext.get().partitionId(), block_no),
            assign_bins(matrix[: len(edges)], edges),
            values,
            flags,
        )
        yield pa.record_batch({"block": [pickle.dumps(tuple(block))]})


class _FeaturePairs:
    """Pairs features so that each pair can be aggregated in one joint histogram.

    Its marginals are the per-feature histograms. Pairing the features with the most and fewest bins keeps it small.
    """

    def __init__(self, bin_counts: Sequence[int]) -> None:
        order = np.argsort(bin_counts).tolist()
        n_pairs = (len(bin_counts) + 1) // 2
        self.widths = bin_counts
        self.features = list(zip(order[:n_pairs], order[::-1][:n_pairs], strict=True))
        self.most_cells = max(
            bin_counts[first] * bin_counts[second] for first, second in self.features
        )

    def cells(self, bins: np.ndarray) -> np.ndarray:
        """Return the joint histogram cell index for each (pair, row)."""
        cells = np.empty((len(self.features), bins.shape[1]), np.uint16)
        for pair_cells, (first, second) in zip(cells, self.features, strict=True):
            pair_cells[:] = bins[first]
            pair_cells *= self.widths[second]
            pair_cells += bins[second]
        return cells

    def margins(self, sums: np.ndarray) -> np.ndarray:
        """Marginalize sums of shape (terms, pairs, nodes * cells) to shape (terms, features, nodes * bins)."""
        sums = sums.reshape(len(sums), len(self.features), -1, self.most_cells)
        marginals = np.zeros(
            (len(sums), len(self.widths), sums.shape[2], max(self.widths)), sums.dtype
        )
        for pair, (first, second) in enumerate(self.features):
            height = self.widths[first]
            width = self.widths[second]
            joint = sums[:, pair, :, : height * width].reshape(
                len(sums), -1, height, width
            )
            marginals[:, first, :, :height] = np.einsum("tnij->tni", joint)
            marginals[:, second, :, :width] = np.einsum("tnij->tnj", joint)
        return marginals.reshape(len(sums), len(self.widths), -1)


class _PreparedBlock(NamedTuple):
    """A block with optional precomputed encodings of its bins, shared by all trees in a pass."""

    block: Block
    paired: np.ndarray | None
    answers: SplitBitmaps | None


class _Splits(NamedTuple):
    """The best split for each node, if one was ``found``. ``means`` and ``sizes`` have one row per child."""

    found: np.ndarray
    feature: np.ndarray
    cut: np.ndarray
    means: np.ndarray
    sizes: np.ndarray
    lighter_side: np.ndarray


# Sparse histograms: the indices of non-empty cells and their sums for each of ``Growth.terms``.
_Histograms = tuple[np.ndarray, np.ndarray]
# One tree level: the splittable nodes and the nodes to aggregate, both in ascending order.
_Level = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class _Frontier:
    """A tree's ``levels`` so far, with the feature ``candidates`` for each splittable node in the last level."""

    tree: Tree
    levels: tuple[_Level, ...]
    candidates: np.ndarray
    pairs: _FeaturePairs
    growth: Growth

    @property
    def n_features(self) -> int:
        return len(self.pairs.widths)

    @property
    def n_bins(self) -> int:
        return max(self.pairs.widths)

    @property
    def level(self) -> int:
        return len(self.levels) - 1

    @property
    def nodes(self) -> np.ndarray:
        return self.levels[-1][0]

    @property
    def subtracts(self) -> bool:
        return self.growth.subtracts(self.n_features)

    def _shape(self, agg_nodes: np.ndarray) -> tuple[int, int]:
        return self.growth.features_read(self.n_features), len(agg_nodes) * self.n_bins

    def adds_pairs(self, n_rows: int) -> bool:
        return (
            self.subtracts
            and len(self.levels[-1][1]) * self.pairs.most_cells * ROWS_PER_PAIR_CELL
            <= n_rows
        )

    def histograms(
        self, blocks: Sequence[_PreparedBlock], examples: Examples
    ) -> _Histograms:
        """Aggregate one task's blocks into sparse histograms for the last level."""
        agg_nodes, sums = self.levels[-1][1], None
        node_to_slot = np.full(2 ** (self.level + 1), -1)
        node_to_slot[agg_nodes] = np.arange(len(agg_nodes))
        use_pairs = self.adds_pairs(sum(block.size for block, *_ in blocks))
        cells_per_node = self.pairs.most_cells if use_pairs else self.n_bins
        for block, paired, bitmaps in blocks:
            sampled, weights, weighted_labels = examples(block, self.tree.number)
            rows = (
                _to_indices(sampled, block.size)
                if isinstance(sampled, slice)
                else np.flatnonzero(sampled)
            )
            slots = take_flat(
                node_to_slot, self.tree.descend(block.bins, self.level, rows, bitmaps)
            )
            selected = np.flatnonzero(slots >= 0)
            rows = take_flat(rows, selected)
            slots = take_flat(slots, selected)
            terms = self.growth.terms(
                take_flat(weights, rows), take_flat(weighted_labels, rows)
            )
            if self.subtracts:
                bins = (paired if use_pairs else block.bins).take(
                    rows, axis=1, mode="wrap"
                )
            else:
                offsets = self.candidates.T.astype(np.intp) * block.size
                bins = take_flat(
                    block.bins, offsets.take(slots, axis=1, mode="wrap") + rows
                )
            if sums is None:
                sums = np.zeros(
                    (len(terms), len(bins), len(agg_nodes) * cells_per_node),
                    terms[0].dtype,
                )
            cells = bins.astype(np.intp)
            cells += slots * cells_per_node
            for totals, term in zip(sums, terms, strict=True):
                for total, cell_indices in zip(totals, cells, strict=True):
                    np.add.at(total, cell_indices, term)
        if use_pairs:
            sums = self.pairs.margins(sums)
        non_empty = np.flatnonzero(sums[-1] != 0)
        return non_empty.astype(np.int32), sums.reshape(len(sums), -1).take(
            non_empty, axis=1
        )

    def merged(self, histograms: Iterable[tuple[int, _Histograms]]) -> np.ndarray:
        """Merge all tasks' weights, weighted labels and optional row counts, each indexed by (node, candidate, bin).

        The input must be keyed and sorted by level. Histogram subtraction requires the histograms of all levels so far.
        """
        n_sums, size_index = (3, 2) if self.growth.counts_rows else (2, 0)
        totals = None
        for level, parts in groupby(histograms, itemgetter(0)):
            (nodes, agg_nodes), parent_totals = self.levels[level], totals
            totals = np.zeros((n_sums, math.prod(self._shape(agg_nodes))))
            for _, (cells, sums) in parts:
                cells = cells.astype(np.intp)
                for total, task_total in zip(
                    totals, self.growth.totals(sums), strict=True
                ):
                    np.add.at(total, cells, task_total.astype(float))
            totals = totals.reshape(n_sums, -1, len(agg_nodes), self.n_bins)
            if self.subtracts and level:
                sibling_totals = parent_totals.take(
                    self.levels[level - 1][0].searchsorted(agg_nodes // 2), axis=2
                )
                sibling_totals -= totals
                sibling_totals *= sibling_totals[size_index] > 0
                parent_slots = (agg_nodes // 2).searchsorted(nodes // 2)
                slots = np.where(
                    agg_nodes[parent_slots] == nodes,
                    parent_slots,
                    parent_slots + len(agg_nodes),
                )
                totals = np.concatenate([totals, sibling_totals], axis=2).take(
                    slots, axis=2
                )
        n_nodes, n_candidates = self.candidates.shape
        return totals[
            :,
            self.candidates if self.subtracts else np.arange(n_candidates),
            np.arange(n_nodes)[:, None],
        ]

    def best_splits(self, histograms: np.ndarray) -> _Splits:
        """Find the splits that most reduce squared error, breaking ties by first feature and then lowest bin."""
        left = histograms.cumsum(axis=-1)
        totals = np.stack([left, left[..., -1:] - left], axis=1).reshape(
            len(left), 2, len(self.nodes), -1
        )
        weights = totals[0]
        min_size = self.growth.min_leaf_size
        sizes = totals[2] if min_size > 1 else np.broadcast_to(np.inf, weights.shape)
        means = np.divide(
            totals[1], weights, out=np.zeros_like(weights), where=weights > 0
        )
        diff = np.abs(means[0] - means[1])
        valid = ((weights > 0) & (sizes >= min_size)).all(axis=0) & (
            diff > MEAN_TOLERANCE * abs(means[0])
        )
        gains = np.divide(
            weights.prod(axis=0) * diff**2,
            weights.sum(axis=0),
            out=np.zeros_like(diff),
            where=valid,
        )
        found = gains.max(axis=1) > 0
        slots = np.arange(len(self.nodes))
        # Splitting after the last bin routes all of the node's rows left.
        best = np.where(found, gains.argmax(axis=1), self.n_bins - 1)
        split_bin = np.where(found, best % self.n_bins, NO_SPLIT).astype(np.uint8)
        feature = self.candidates[slots, best // self.n_bins]
        smaller_side = (totals[2] if len(totals) > 2 else weights)[
            :, slots, best
        ].argmin(axis=0)
        return _Splits(
            found,
            feature,
            split_bin,
            means[:, slots, best],
            sizes[:, slots, best],
            smaller_side,
        )

    def split(self, splits: _Splits) -> tuple[_Level, ...]:
        """Apply the splits to the tree and return ``levels`` extended with the children large enough to split."""
        tree = self.tree
        children = np.stack([2 * self.nodes, 2 * self.nodes + 1])
        tree.feature[self.nodes], tree.cut[self.nodes] = splits.feature, splits.cut
        for shift in range(tree.depth - self.level):
            tree.mean[children << shift] = splits.means
        splittable = splits.found & (splits.sizes >= 2 * self.growth.min_leaf_size)
        nodes = np.sort(children[splittable])
        smaller = (children[0] + splits.lighter_side)[splittable.any(axis=0)]
        return *self.levels, (nodes, smaller if self.subtracts else nodes)


# Histograms keyed by (tree ID, level, task index).
_KeyedHistograms = tuple[tuple[int, int, int], _Histograms]


def _prepare_worker() -> None:
    """Reduce memory management overhead, which would otherwise dominate short tasks.

    After freeing a large array, the C allocator reuses memory for smaller ones instead of mapping new pages. Freezing
    existing objects stops the garbage collection after each task from rescanning all imported modules.
    """
    np.empty(REUSED_BYTES, np.uint8)
    if len(gc.get_objects()) > MOST_OBJECTS_VISITED:
        gc.freeze()


def _prepare_blocks(
    blocks: Sequence[Block], frontiers: Sequence[_Frontier]
) -> list[_PreparedBlock]:
    pairs = frontiers[0].pairs
    n_rows = sum(block.size for block in blocks)
    use_pairs = any(frontier.adds_pairs(n_rows) for frontier in frontiers)
    max_bins = min(BINS_PER_TREE * len(frontiers), 8 * MOST_ANSWER_BYTES / n_rows)
    use_bitmaps = frontiers[0].level > COLUMN_LEVELS and sum(pairs.widths) <= max_bins
    paired = (pairs.cells(block.bins) if use_pairs else None for block in blocks)
    bitmaps = (
        SplitBitmaps(block.bins, pairs.widths) if use_bitmaps else None
        for block in blocks
    )
    return list(map(_PreparedBlock, blocks, paired, bitmaps))


def _accumulate_histograms(
    frontiers: Sequence[_Frontier],
    examples: Examples,
    task: int,
    cached: Iterable[tuple],
) -> Iterator[_KeyedHistograms]:
    _prepare_worker()
    if blocks := [Block(*fields) for fields in cached]:
        prepared = _prepare_blocks(blocks, frontiers)
        for frontier in frontiers:
            yield (frontier.tree.number, frontier.level, task), frontier.histograms(
                prepared, examples
            )


def _merge_and_find_splits(
    frontiers: Mapping[int, _Frontier], histograms: Iterable[_KeyedHistograms]
) -> Iterator[tuple[int, tuple]]:
    _prepare_worker()
    for tree_no, parts in groupby(histograms, lambda kv: kv[0][0]):
        if frontier := frontiers.get(tree_no):
            yield tree_no, tuple(
                frontier.best_splits(
                    frontier.merged((key[1], part) for key, part in parts)
                )
            )


def _concat_blocks(parts: Sequence[Block]) -> Block:
    if len(parts) == 1:
        return parts[0]
    values = tuple(
        map(np.concatenate, zip(*(part.values for part in parts), strict=True))
    )
    return Block(
        parts[0].place,
        np.concatenate([part.bins for part in parts], axis=1),
        values,
        (),
    )


def _iter_node_rows(
    tree: Tree,
    nodes: Sequence[int],
    sampler: Callable[[Block], np.ndarray],
    blocks: Iterable[Block],
) -> Iterator[tuple[int, Block, np.ndarray | float]]:
    """Yield (node slot, row chunk, multipliers) for the sampled rows of the given nodes, all on one level.

    At the root, multiplying the few unsampled rows by 0 is cheaper than filtering them out. At deeper levels, each
    node's rows are buffered across blocks to amortize the fixed cost of processing a chunk.
    """
    if not (level := nodes[0].bit_length() - 1):
        yield from ((0, block, sampler(block).astype(float)) for block in blocks)
        return
    buffers = {}
    for block in blocks:
        sampled = sampler(block)
        row_nodes = tree.descend(block.bins, level)
        for slot, node in enumerate(nodes):
            buffers.setdefault(slot, []).append(
                block.part(np.flatnonzero(sampled & (row_nodes == node)))
            )
            if (
                sum(part.size for part in buffers[slot])
                >= LIGHTER_SHARE * ROWS_PER_BLOCK
            ):
                yield slot, _concat_blocks(buffers.pop(slot)), 1.0
    yield from ((slot, _concat_blocks(parts), 1.0) for slot, parts in buffers.items())


def node_histograms(
    tree: Tree,
    nodes: Sequence[int],
    bin_counts: Sequence[int],
    sampler: Callable[[Block], np.ndarray],
    targets: Targets,
    cached: Iterable[tuple],
) -> np.ndarray:
    """Compute a task's histograms for the given nodes of one level, with all features' bins concatenated.

    Weights and weighted labels are stored as the real and imaginary parts of complex numbers, so one addition sums both.
    """
    _prepare_worker()
    pairs = _FeaturePairs(bin_counts)
    joint_histograms = [
        np.zeros((len(nodes), bin_counts[first] * bin_counts[second]), complex)
        for first, second in pairs.features
    ]
    for slot, chunk, multipliers in _iter_node_rows(
        tree, nodes, sampler, starmap(Block, cached)
    ):
        terms = np.empty(chunk.size, complex)
        for part, target in zip((terms.real, terms.imag), targets(chunk), strict=True):
            np.multiply(target, multipliers, out=part)
        for joint, cells in zip(joint_histograms, pairs.cells(chunk.bins), strict=True):
            np.add.at(joint[slot], cells.astype(np.intp), terms)
    marginals = {}
    for (first, second), joint in zip(pairs.features, joint_histograms, strict=True):
        joint = joint.reshape(len(nodes), bin_counts[first], bin_counts[second])
        marginals |= {first: joint.sum(axis=2), second: joint.sum(axis=1)}
    sums = np.concatenate(
        [marginals[feature] for feature in range(len(bin_counts))], axis=1
    )
    return np.stack([sums.real, sums.imag], axis=1)


def _sum_in_order(parts: Iterable[tuple[int, np.ndarray]]) -> np.ndarray:
    return sum(part for _, part in sorted(parts, key=itemgetter(0)))


def total_of_tasks(blocks: RDD, add_up: Callable[[Iterable], np.ndarray]) -> np.ndarray:
    """Apply ``add_up`` to each partition and sum the resulting small arrays in a deterministic order."""
    partial_sums = blocks.mapPartitionsWithIndex(
        lambda task, cached: [(task, add_up(cached))]
    )
    if partial_sums.getNumPartitions() <= MOST_TASKS_COLLECTED:
        return _sum_in_order(partial_sums.collect())
    return (
        partial_sums.repartition(1)
        .mapPartitions(lambda partition: [_sum_in_order(partition)])
        .collect()[0]
    )


class BinnedRows:
    """Context manager that bins ``rows`` into ``Block``s and caches them until exit.

    As in Spark ML, the bin ``edges`` are quantiles of a sample of ``n_bins`` squared rows, and sampling depends on each
    row's partition and position, so the input should be materialized with a stable layout. Partitions with fewer than
    ``rows_per_task`` rows are merged, and each partition is replicated on ``copies`` executors.
    """

    def __init__(
        self,
        rows: DataFrame,
        inputs: Sequence[Column | str],
        values: Sequence[Column],
        n_bins: int,
        seed: int,
        flags: Sequence[Column] = (),
        rows_per_task: int = 1,
        copies: int = 1,
    ) -> None:
        columns = [
            *(to_column(col).cast("double") for col in (*inputs, *values)),
            *flags,
        ]
        projected_df = rows.select(
            *(col.alias(f"_{index}") for index, col in enumerate(columns))
        )
        n_rows = max(1, get_row_count(rows))
        fraction = min(1.0, max(n_bins**2, MIN_ROWS_FOR_EDGES) / n_rows)
        sample = (
            projected_df.select(projected_df.columns[: len(inputs)])
            .sample(fraction, seed)
            .toArrow()
        )
        self.edges = [
            _compute_bin_edges(feature.to_numpy(), n_bins) for feature in sample.columns
        ]
        self._packed = projected_df.mapInArrow(
            partial(_pack_blocks, self.edges, len(values)), "block binary"
        )
        self._n_tasks = max(2, math.ceil(n_rows / rows_per_task))
        self._storage = StorageLevel(
            True, True, False, deserialized=True, replication=copies
        )

    def stored(self) -> BinnedRows:
        """Materialize the binned rows to shared storage. Each ``copy`` of the result then caches its own blocks."""
        self._packed = materialize(self._packed)
        return self

    def __enter__(self) -> BinnedRows:
        self._blocks = self._packed.rdd.map(itemgetter(0)).map(pickle.loads)
        if self._n_tasks < self._blocks.getNumPartitions():
            keyed_blocks = self._blocks.keyBy(itemgetter(0))
            self._blocks = keyed_blocks.repartitionAndSortWithinPartitions(
                self._n_tasks, sum
            ).values()
        self._blocks.persist(self._storage)
        return self

    def __exit__(self, *_: object) -> None:
        self._blocks.unpersist()

    def update(self, transform: Callable[[Block], Block]) -> None:
        """Apply ``transform`` to each block, cache the result and unpersist the previous blocks."""
        previous, self._blocks = self._blocks, self._blocks.map(
            lambda fields: tuple(transform(Block(*fields)))
        )
        try:
            self._blocks.persist(self._storage).count()
        finally:
            previous.unpersist()

    def grow(
        self, tree_ids: Iterable[int], examples: Examples, growth: Growth
    ) -> list[Tree]:
        """Grow the trees with the given IDs together, level by level."""
        tree_ids, n_features = list(tree_ids), len(self.edges)
        max_agg_nodes = 2 ** max(0, growth.depth - 1 - growth.subtracts(n_features))
        trees_per_pass = max(
            1,
            CELLS_PER_PASS
            // (max_agg_nodes * growth.features_read(n_features) * self._n_bins),
        )
        groups = (
            tree_ids[start : start + trees_per_pass]
            for start in range(0, len(tree_ids), trees_per_pass)
        )
        return [
            tree
            for group in groups
            for tree in self._grow_group(group, trees_per_pass, examples, growth)
        ]

    def _grow_group(
        self,
        tree_ids: Sequence[int],
        trees_per_task: int,
        examples: Examples,
        growth: Growth,
    ) -> list[Tree]:
        """Grow a group of trees, rereading parent histograms from earlier levels' co-partitioned shuffle output."""
        n_partitions = min(
            len(tree_ids),
            math.ceil(len(tree_ids) * self._blocks.getNumPartitions() / trees_per_task),
        )
        trees = [Tree(tree_no, growth.depth) for tree_no in tree_ids]
        by_tree = itemgetter(0)
        all_histograms = None
        levels = dict.fromkeys(trees, ROOT_LEVELS)
        for level in range(growth.depth):
            active_trees = (tree for tree in trees if len(levels[tree][-1][0]))
            if not (
                frontiers := {
                    tree.number: self._frontier(tree, levels[tree], growth)
                    for tree in active_trees
                }
            ):
                break
            histograms = self._blocks.mapPartitionsWithIndex(
                partial(_accumulate_histograms, list(frontiers.values()), examples)
            )
            histograms = histograms.partitionBy(n_partitions, by_tree)
            all_histograms = (
                all_histograms.union(histograms)
                if level and growth.subtracts(len(self.edges))
                else histograms
            )
            # Merge histograms in a deterministic order so rounding error cannot change tie-breaking between runs.
            sorted_histograms = all_histograms.repartitionAndSortWithinPartitions(
                n_partitions, by_tree
            )
            for tree_no, splits in sorted_histograms.mapPartitions(
                partial(_merge_and_find_splits, frontiers)
            ).collect():
                levels[frontiers[tree_no].tree] = frontiers[tree_no].split(
                    _Splits(*splits)
                )
        return trees

    def grow_shallow(
        self, tree_no: int, add_up: NodeSums, min_weight: float, growth: Growth
    ) -> Tree:
        """Grow one shallow tree with no minimum leaf size. Row weights must be at least ``min_weight``.

        Only the child with less total weight is aggregated. Its sibling is derived by subtraction from the parent.
        """
        valid_bins = np.arange(self._n_bins) < np.array(self.widths)[:, None]
        tree = Tree(tree_no, growth.depth)
        levels = ROOT_LEVELS
        node_sums = {}

        def get_smaller_child(node: int) -> int:
            weights = node_sums[node][0, tree.feature[node]]
            return 2 * node + int(
                2 * weights[: int(tree.cut[node]) + 1].sum() > weights.sum()
            )

        for level in range(growth.depth):
            if not len(nodes := levels[-1][0]):
                break
            agg_nodes = (
                [get_smaller_child(node // 2) for node in nodes[::2].tolist()]
                if level
                else [1]
            )
            histograms = np.zeros((len(agg_nodes), 2, *valid_bins.shape))
            histograms[..., valid_bins] = self.total(
                partial(add_up, vars(tree), agg_nodes)
            )
            for node, sums in zip(agg_nodes, histograms, strict=True):
                node_sums[node] = sums
                if level:
                    sibling_sums = node_sums[node // 2] - sums
                    # Zero out rounding error in empty bins so it is not mistaken for a row.
                    node_sums[node ^ 1] = np.where(
                        sibling_sums[0] > min_weight / 2, sibling_sums, 0
                    )
            frontier = self._frontier(tree, levels, growth)
            candidate_sums = [
                node_sums[node][:, features]
                for node, features in zip(nodes, frontier.candidates, strict=True)
            ]
            levels = frontier.split(
                frontier.best_splits(np.stack(candidate_sums, axis=1))
            )
        return tree

    @property
    def widths(self) -> list[int]:
        """The number of bins for each feature."""
        return [len(edges) + 1 for edges in self.edges]

    @property
    def _n_bins(self) -> int:
        return max(self.widths)

    def _frontier(
        self, tree: Tree, levels: tuple[_Level, ...], growth: Growth
    ) -> _Frontier:
        level = len(levels) - 1
        nodes = levels[-1][0]
        features = np.arange(len(self.edges), dtype=np.int32)
        seeds = np.random.SeedSequence(
            growth.seed % 2**64, spawn_key=(tree.number, level)
        )
        shuffled = np.random.default_rng(seeds).permuted(
            np.tile(features, (len(nodes), 1)), axis=1
        )
        candidates = np.sort(shuffled[:, : growth.features_per_node])
        return _Frontier(tree, levels, candidates, _FeaturePairs(self.widths), growth)

    def total(self, add_up: Callable[[Iterable[tuple]], np.ndarray]) -> np.ndarray:
        """Apply ``add_up`` to each partition of cached blocks and sum the resulting small arrays."""
        return total_of_tasks(self._blocks, add_up)
