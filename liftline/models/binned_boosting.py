"""Gradient boosting for large tables, built on ``BinnedRows``.

Loss functions and step sizes match Spark ML, and the results are Spark ML models that can be saved and loaded as usual.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from copy import copy
from functools import partial
from operator import methodcaller

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.regression import DecisionTreeRegressionModel, GBTRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from liftline.functions.values import to_column, is_binary
from liftline.models import saved_form
from liftline.models.binned import (
    ALL_ROWS,
    MOST_TASKS_COLLECTED,
    BinnedRows,
    Block,
    Growth,
    Tree,
    node_histograms,
)
from liftline.models.trees import (
    Positions,
    LeafRouter,
    as_matrix,
    export_trees,
    take_flat,
)
from liftline.runtime import (
    PrePickledFunction,
    is_local,
    literal_table,
    get_or_compute,
    get_row_count,
    while_needed,
)
from liftline.settings import Boosting

# Rounds between updates of the cached margins. In between, each pass applies the pending trees on the fly.
ROUNDS_PER_UPDATE = 5
# One level of one tree needs so little work per row that startup overhead would dominate a smaller task.
# Task size scales up to the larger limit to keep the task count low enough to collect sums without a shuffle.
SMALL_TASK_ROWS = 400_000
LARGE_TASK_ROWS = 1_000_000
# Short tasks wait for data locality. Without replication, partitions cached unevenly while other work was running
# would leave some executors idle in each of the hundreds of jobs.
CACHED_COPIES = 2
# Deeper trees have too many nodes to aggregate individually and collect their histograms.
MOST_SHALLOW_LEVELS = 4
# Rounding probabilities to three decimals gives at most 1,001 buckets; a calibration shift is nearly linear in each.
POOLED_DECIMALS = 3
# The uid is saved with the model, so this prefix still identifies models trained here after loading.
UID_PREFIX = "binned_"
SAVED_NODES = """treeID int, nodeData struct<
    id: int, prediction: double, impurity: double, impurityStats: array<double>, rawCount: long, gain: double,
    leftChild: int, rightChild: int,
    split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>>"""

# Computes the negative gradient of the loss from labels and margins.
NegativeGradient = Callable[[np.ndarray, np.ndarray], np.ndarray]


def _logistic_negative_gradient(signs: np.ndarray, margins: np.ndarray) -> np.ndarray:
    scaled_signs = (2 * signs).astype(float)
    odds = scaled_signs * margins
    with np.errstate(over="ignore"):
        np.exp(odds, out=odds)
    odds += 1
    scaled_signs *= 2
    return np.divide(scaled_signs, odds, out=odds)


def _squared_descent(labels: np.ndarray, margins: np.ndarray) -> np.ndarray:
    return 2 * (labels - margins)


def _margins_to_probabilities(margins: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        return 1 / (1 + np.exp(-2 * margins))


def _step_size(tree: Tree, boosting: Boosting) -> float:
    """Return the learning rate, or 1.0 for the first tree, which fits the labels directly."""
    return float(boosting.learning_rate) if tree.number else 1.0


def _update_margins(trees: Sequence[Tree], boosting: Boosting, block: Block) -> Block:
    labels, margins = block.values
    for tree in trees:
        updates = take_flat(
            _step_size(tree, boosting) * tree.mean, tree.descend(block.bins, tree.depth)
        )
        margins = np.add(updates, margins, out=updates)
    return block._replace(values=(labels, margins))


def _boost(
    binned: BinnedRows,
    negative_gradient: NegativeGradient,
    positive_weight: float,
    boosting: Boosting,
    seed: int,
) -> tuple[list[Tree], list[Tree]]:
    """Run gradient boosting and return all trees, plus the pending ones not yet applied to the cached margins."""
    for name in ("learning_rate", "row_share", "feature_share"):
        if not 0 < getattr(boosting, name) <= 1:
            raise ValueError(
                f"The {name} must be above 0 and at most 1, not {getattr(boosting, name)}"
            )

    def compute_targets(
        pending: Sequence[Tree], tree_no: int, block: Block
    ) -> tuple[np.ndarray, np.ndarray]:
        labels, margins = _update_margins(pending, boosting, block).values
        residuals = (
            negative_gradient(labels, margins) if tree_no else labels.astype(float)
        )
        if positive_weight == 1:
            return np.broadcast_to(1.0, block.size), residuals
        weights = take_flat(
            np.array([1.0, positive_weight]), (labels > 0).view(np.uint8)
        )
        return weights, np.multiply(residuals, weights, out=residuals)

    def sample_examples(
        pending: Sequence[Tree], block: Block, tree_no: int
    ) -> tuple[Positions, np.ndarray, np.ndarray]:
        sampled = block.drawn(seed, tree_no, boosting.row_share)
        return ALL_ROWS, *(
            term * sampled for term in compute_targets(pending, tree_no, block)
        )

    bin_counts = binned.widths

    @PrePickledFunction
    def compute_histograms(
        pending: Sequence[dict],
        tree_fields: dict,
        nodes: Sequence[int],
        cached: Iterable[tuple],
    ) -> np.ndarray:
        tree = Tree.of(tree_fields)
        pending_trees = [Tree.of(fields) for fields in pending]
        sampler = methodcaller("drawn", seed, tree.number, boosting.row_share)
        return node_histograms(
            tree,
            nodes,
            bin_counts,
            sampler,
            partial(compute_targets, pending_trees, tree.number),
            cached,
        )

    def grow_tree(pending: Sequence[Tree], tree_no: int) -> Tree:
        if boosting.depth > MOST_SHALLOW_LEVELS:
            return binned.grow([tree_no], partial(sample_examples, pending), growth)[0]
        min_weight = min(1.0, positive_weight)
        return binned.grow_shallow(
            tree_no,
            partial(compute_histograms, [vars(tree) for tree in pending]),
            min_weight,
            growth,
        )

    growth, trees, pending = (
        Growth(
            boosting.depth, math.ceil(boosting.feature_share * len(binned.edges)), seed
        ),
        [],
        [],
    )
    for tree_no in range(boosting.rounds):
        if len(pending) == ROUNDS_PER_UPDATE:
            binned.update(partial(_update_margins, pending, boosting))
            trees, pending = trees + pending, []
        pending = [*pending, grow_tree(pending, tree_no)]
    return trees + pending, pending


def _compute_calibration_sums(
    trees: Sequence[Tree],
    boosting: Boosting,
    positive_weight: float,
    cached: Iterable[tuple],
) -> np.ndarray:
    """Compute a task's sums per probability bucket after applying the pending ``trees`` to its margins."""
    scale = 10**POOLED_DECIMALS
    totals = np.zeros((3, scale + 1))
    for fields in cached:
        signs, margins = _update_margins(trees, boosting, Block(*fields)).values
        probabilities = _margins_to_probabilities(margins)
        buckets, weights = (probabilities * scale + 0.5).astype(np.intp), np.where(
            signs > 0, positive_weight, 1.0
        )
        totals += [
            np.bincount(buckets, weights * term, scale + 1)
            for term in (1, probabilities, signs > 0)
        ]
    return totals


def _serialize_nodes(
    tree: Tree, edges: Sequence[np.ndarray]
) -> Iterator[tuple[int, tuple]]:
    """Yield the tree's ``SAVED_NODES`` rows. Impurities, counts and gains do not affect scoring and are set to 0."""
    rules = tree.rules(edges)
    nodes = [1, *(2 * node + side for node in rules for side in (0, 1))]
    ids = {node: index for index, node in enumerate(nodes)}
    for node, saved_id in ids.items():
        split = (
            (rules[node][0], [rules[node][1]], -1) if node in rules else (-1, [], -1)
        )
        children = ids.get(2 * node, -1), ids.get(2 * node + 1, -1)
        # A root without a split stores its mean in node 2.
        yield tree.number, (
            saved_id,
            tree.mean[max(node, 2)],
            0.0,
            [0.0] * 3,
            0,
            0.0,
            *children,
            split,
        )


def _to_spark_model(
    kind: type,
    spark: SparkSession,
    trees: Sequence[Tree],
    edges: Sequence[np.ndarray],
    boosting: Boosting,
) -> GBTClassificationModel | GBTRegressionModel:
    """Convert the trees to a Spark ML model via its persistence format, which ``export_trees`` also reads."""
    build_metadata = partial(
        saved_form.metadata,
        spark,
        uid_prefix=UID_PREFIX,
        params={"impurity": "variance"},
    )
    model_metadata = build_metadata(kind, numFeatures=len(edges), numTrees=len(trees))
    tree_metadata = build_metadata(DecisionTreeRegressionModel)
    tree_rows = [
        (tree.number, tree_metadata, _step_size(tree, boosting)) for tree in trees
    ]
    tables = {
        "treesMetadata": literal_table(
            spark, tree_rows, "treeID int, metadata string, weights double"
        ),
        "data": literal_table(
            spark,
            [node for tree in trees for node in _serialize_nodes(tree, edges)],
            SAVED_NODES,
        ),
    }
    return saved_form.load(spark, kind, model_metadata, tables)


def was_binned(model: object) -> bool:
    """Return whether the model was boosted on a large binned table, and so is likely to score large tables too."""
    return isinstance(
        model, GBTClassificationModel | GBTRegressionModel
    ) and model.uid.startswith(UID_PREFIX)


def _build_router(
    spark: SparkSession, model: GBTClassificationModel | GBTRegressionModel
) -> tuple[LeafRouter, np.ndarray]:
    """Return a ``LeafRouter`` for the model's trees and each leaf's contribution to the margin."""
    features = [str(index) for index in range(model.numFeatures)]
    weights = model.treeWeights
    splits, predictions = export_trees(spark, model, features)
    router = LeafRouter(splits, features, range(len(weights)))
    return router, np.array(
        [weights[tree] * predictions[tree, node] for tree, node in router.leaves]
    )


def predict_in_batches(
    spark: SparkSession,
    model: GBTClassificationModel | GBTRegressionModel,
    inputs: Sequence[Column | str],
) -> Column:
    """Return the class 1 probability or regression prediction, without building a feature vector for each row."""
    router, leaf_values = get_or_compute(
        model, "routes", partial(_build_router, spark, model)
    )
    is_classifier = isinstance(model, GBTClassificationModel)

    @F.arrow_udf("double")
    def predict_batch(*columns: pa.Array) -> pa.Array:
        if any(values.null_count for values in columns):
            raise ValueError("A row with a null feature cannot be scored")
        values = as_matrix(columns)
        # Spark ML routes NaN to the right child.
        values[np.isnan(values)] = np.inf
        margins = sum(take_flat(leaf_values, leaves) for leaves in router.route(values))
        return pa.array(
            _margins_to_probabilities(margins) if is_classifier else margins
        )

    return predict_batch(*(to_column(col).cast("double") for col in inputs))


@contextmanager
def _cached_binned_rows(
    rows: DataFrame,
    inputs: Sequence[Column | str],
    label: str,
    as_signs: bool,
    n_bins: int,
    seed: int,
) -> Iterator[BinnedRows]:
    """Yield cached blocks with labels and margins. Concurrent fits on the same named columns share one binning pass."""
    labels = (
        F.when(is_binary(label), 2 * F.col(label) - 1) if as_signs else F.col(label)
    )
    input_keys = tuple(col if isinstance(col, str) else object() for col in inputs)

    def materialize_bins() -> BinnedRows:
        rows_per_task = min(
            max(SMALL_TASK_ROWS, math.ceil(get_row_count(rows) / MOST_TASKS_COLLECTED)),
            LARGE_TASK_ROWS,
        )
        values = [labels, F.lit(0)]
        replication = 1 if is_local(rows.sparkSession) else CACHED_COPIES
        return BinnedRows(
            rows,
            inputs,
            values,
            n_bins,
            seed,
            rows_per_task=rows_per_task,
            copies=replication,
        ).stored()

    with while_needed(
        rows, ("bins", input_keys, label, as_signs, n_bins, seed), materialize_bins
    ) as shared, copy(shared) as binned:
        yield binned


def boost_classifier(
    rows: DataFrame,
    inputs: Sequence[Column | str],
    label: str,
    positive_weight: float,
    boosting: Boosting,
    seed: int,
) -> tuple[GBTClassificationModel, np.ndarray]:
    """Fit a gradient-boosted binary classifier with logistic loss and return it with its calibration statistics.

    The statistics are the sums of weights, weighted probabilities and weighted labels per probability bucket. They are
    computed from the margins already cached for boosting, so no rows need to be rescored.
    """
    with _cached_binned_rows(
        rows, inputs, label, as_signs=True, n_bins=boosting.bins, seed=seed
    ) as binned:
        trees, pending = _boost(
            binned, _logistic_negative_gradient, positive_weight, boosting, seed
        )
        sums = binned.total(
            partial(_compute_calibration_sums, pending, boosting, positive_weight)
        )
    return (
        _to_spark_model(
            GBTClassificationModel, rows.sparkSession, trees, binned.edges, boosting
        ),
        sums[:, sums[0] > 0],
    )


def boost_regressor(
    rows: DataFrame,
    inputs: Sequence[Column | str],
    label: str,
    boosting: Boosting,
    seed: int,
) -> GBTRegressionModel:
    """Fit a gradient-boosted regressor with squared loss."""
    with _cached_binned_rows(
        rows, inputs, label, as_signs=False, n_bins=boosting.bins, seed=seed
    ) as binned:
        trees, _ = _boost(binned, _squared_descent, 1.0, boosting, seed)
    return _to_spark_model(
        GBTRegressionModel, rows.sparkSession, trees, binned.edges, boosting
    )
