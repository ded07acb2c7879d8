"""Random forests and treatment effect trees for large tables, trained on ``BinnedRows``."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftline.functions.values import to_column, is_binary
from liftline.models.binned import BinnedRows, Block, Growth, Tree, assign_bins
from liftline.models.trees import SPLITS_SCHEMA, as_matrix, take_flat
from liftline.settings import Settings

_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(10)])
# Maps a row's random uint16 to its Poisson(1) count in a bootstrap sample.
POISSON_LOOKUP = _POISSON_CDF.searchsorted((np.arange(2**16) + 0.5) / 2**16).astype(
    np.int8
)
# Histogram size barely depends on row count, so a smaller task would spend longer shuffling than processing rows.
ROWS_PER_TASK = 250_000


@dataclass(frozen=True)
class AveragedTrees:
    """A random forest classifier whose probability is the positive rate of a row's leaf, averaged over all trees."""

    trees: Sequence[Tree]
    edges: Sequence[np.ndarray]

    def probability(self, inputs: Sequence[Column | str]) -> Column:
        @F.arrow_udf("double")
        def predict_probability(*values: pa.Array) -> pa.Array:
            bins = assign_bins(as_matrix(values), self.edges)
            return pa.array(
                sum(tree.predict(bins) for tree in self.trees) / len(self.trees)
            )

        return predict_probability(*(to_column(col).cast("double") for col in inputs))


def _bootstrap(
    seed: int, label_no: int, block: Block, tree_no: int
) -> tuple[np.ndarray, ...]:
    counts = take_flat(POISSON_LOOKUP, block.lots(seed, tree_no))
    return counts > 0, counts, counts * block.values[label_no]


def fit_binned_forests(
    rows: DataFrame,
    inputs: Sequence[Column | str],
    labels: Sequence[str],
    settings: Settings,
) -> dict[str, AveragedTrees]:
    """Fit one random forest per label, using bootstrap samples and sqrt(n_features) candidate features per node.

    The rows are binned once for all labels. For a binary label, least squares chooses the same splits as Gini impurity.
    """
    forest, seed = settings.forest, settings.seed
    growth = Growth(
        forest.depth, math.ceil(math.sqrt(len(inputs))), seed, whole_numbers=True
    )
    values = [F.when(is_binary(label), F.col(label)) for label in labels]
    tree_ids = range(forest.trees)
    with BinnedRows(
        rows, inputs, values, forest.bins, seed, rows_per_task=ROWS_PER_TASK
    ) as binned:
        return {
            label: AveragedTrees(
                binned.grow(tree_ids, partial(_bootstrap, seed, label_no), growth),
                binned.edges,
            )
            for label_no, label in enumerate(labels)
        }


def _subsample_rows(
    flags: Mapping[int, int], share: float, seed: int, block: Block, tree_no: int
) -> tuple[np.ndarray, ...]:
    return block.flag(flags[tree_no]) & block.drawn(seed, tree_no, share), *block.values


def grow_splits(
    rows: DataFrame,
    label: Column,
    weight: Column,
    group_filters: Mapping[range, Column],
    settings: Settings,
    min_leaf_size: int,
    row_share: float,
) -> pa.Table:
    """Fit regression trees, each on a ``row_share`` sample of its group's filtered rows, and return the splits table."""
    forest = settings.forest
    features = settings.roles.features
    seed = settings.seed
    flags = {
        tree_no: index for index, group in enumerate(group_filters) for tree_no in group
    }
    growth = Growth(forest.depth, len(features), seed, min_leaf_size)
    values = [weight, weight * label]
    conditions = list(group_filters.values())
    with BinnedRows(
        rows, features, values, forest.bins, seed, conditions, ROWS_PER_TASK
    ) as binned:
        trees = binned.grow(
            flags, partial(_subsample_rows, flags, row_share, seed), growth
        )
    splits = [
        dict(
            zip(
                SPLITS_SCHEMA.names,
                (tree.number, node, features[feature], threshold),
                strict=True,
            )
        )
        for tree in trees
        for node, (feature, threshold) in tree.rules(binned.edges).items()
    ]
    return pa.Table.from_pylist(splits, SPLITS_SCHEMA)
