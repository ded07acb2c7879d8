"""Forest explainability: node-level audit statistics and per-feature contributions to effect estimates."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftline.functions.draws import random_uniform
from liftline.models.causal_forest import choose_splits, overall_effect
from liftline.models.honest_leaves import HonestForestModel, as_moments, leaf_totals
from liftline.models.trees import (
    SPLITS_SCHEMA,
    LeafRouter,
    as_doubles,
    as_matrix,
    collect_model_table,
)
from liftline.runtime import materialize
from liftline.settings import Settings

# A unit's role in a tree: splitting sample, estimation sample or out-of-bag.
SPLITTING, ESTIMATING, NOT_DRAWN = ROLES_IN_TREE = (0, 1, 2)
NODE_KEY = ["tree_no", "node_no"]


def _path_to_node(node_expr: str) -> Column:
    """Return an array of the node's ID and the IDs of its ancestors."""
    return F.expr(
        f"transform(sequence(0, length(bin({node_expr})) - 1), steps -> shiftright({node_expr}, steps))"
    )


def _aggregate_node_totals(totals_df: DataFrame) -> DataFrame:
    def sum_for_role(role: int, col_name: str) -> Column:
        return F.sum(F.when(F.col("group") == role, F.col(col_name)).otherwise(0))

    agg_exprs = {
        "n_units": F.sum("n"),
        "n_split": sum_for_role(SPLITTING, "n"),
        "n_estimate": sum_for_role(ESTIMATING, "n"),
    }
    agg_exprs |= {name: sum_for_role(ESTIMATING, name) for name in ("ty", "tt")}
    exploded_df = totals_df.withColumn("node_no", F.explode(_path_to_node("leaf_no")))
    return exploded_df.groupBy(*NODE_KEY).agg(
        *(expr.alias(name) for name, expr in agg_exprs.items())
    )


def _prune_splits(nodes_df: DataFrame, min_leaf_size: int) -> DataFrame:
    """Prune splits where a child has fewer than ``min_leaf_size`` estimation units."""
    undersized_df = nodes_df.where(
        (F.col("n_estimate") < min_leaf_size) & (F.col("node_no") > 1)
    )
    pruned_splits_df = undersized_df.groupBy("tree_no").agg(
        F.collect_set(F.shiftright("node_no", 1)).alias("undone")
    )
    is_leaf = F.array_contains("undone", F.col("node_no"))
    has_pruned_ancestor = F.arrays_overlap("undone", _path_to_node("node_no div 2"))
    retained_df = nodes_df.join(pruned_splits_df, "tree_no", "left").where(
        ~has_pruned_ancestor.eqNullSafe(True)
    )
    return retained_df.withColumns(
        {
            name: F.when(is_leaf, None).otherwise(F.col(name))
            for name in ("feature", "threshold")
        }
    )


def grow_auditable_forest(
    residuals: DataFrame,
    settings: Settings = Settings(),
    subsampling_rate: float = 0.45,
) -> tuple[HonestForestModel, DataFrame]:
    """Fit an honest forest and return it with an audit DataFrame of all its nodes.

    Each tree samples units independently at ``subsampling_rate``, using half for splitting and half for estimation.
    The audit lists each node's unit counts, in total and per half, and its ``effect``. In non-root nodes, both halves
    meet the minimum leaf size. On large datasets, all trees are fitted in shared passes over the data.
    """
    if not 0 < subsampling_rate <= 1:
        raise ValueError(
            f"A tree's share of the units must be above 0 and at most 1, not {subsampling_rate}"
        )
    spark = residuals.sparkSession
    roles = settings.roles
    min_leaf_size = settings.forest.min_leaf_size
    # Pad by four standard deviations of the size difference between the halves so that splits rarely need pruning.
    padded_leaf_size = min_leaf_size + math.ceil(4 * math.sqrt(2 * min_leaf_size))
    split_filters, role_cols = {}, {}
    for tree in range(settings.forest.trees):
        random_value = random_uniform(roles.unit_id, settings.seed, f"tree {tree}")
        role_cols[f"_use_{tree}"] = tree_role = F.least(
            F.floor(2 * random_value / subsampling_rate), F.lit(NOT_DRAWN)
        ).cast("byte")
        split_filters[range(tree, tree + 1)] = tree_role == SPLITTING
    splits = choose_splits(
        residuals, split_filters, settings, padded_leaf_size
    ).combine_chunks()

    totals_df = leaf_totals(
        residuals.withColumns(role_cols),
        splits,
        roles.features,
        dict(enumerate(role_cols)),
        len(ROLES_IN_TREE),
    )
    nodes_df = _prune_splits(
        materialize(
            _aggregate_node_totals(totals_df).join(
                spark.createDataFrame(splits), NODE_KEY, "left"
            )
        ),
        min_leaf_size,
    )
    nonempty_leaves_df = nodes_df.where(
        F.isnull("feature") & (F.col("n_estimate") > 0)
    ).withColumn("group", F.lit(0))
    parts = {
        "splits": collect_model_table(
            nodes_df.dropna(subset="feature").select(SPLITS_SCHEMA.names)
        ),
        "leaves": collect_model_table(
            as_moments(
                nonempty_leaves_df.withColumnsRenamed(
                    {"node_no": "leaf_no", "n_estimate": "n"}
                )
            )
        ),
        "overall": overall_effect(residuals),
    }
    effect = F.try_divide("ty", "tt").alias("effect")
    audit_df = nodes_df.select(
        *SPLITS_SCHEMA.names, "n_units", "n_split", "n_estimate", effect
    )
    return HonestForestModel("honest_forest", roles.features, parts), audit_df


def _compute_leaf_contributions(
    forest: HonestForestModel, router: LeafRouter
) -> tuple[float | None, np.ndarray]:
    """Return the overall effect and a per-leaf lookup table.

    Each row holds the leaf's two moments, followed by each feature's contribution along the decision path.
    """
    leaves = (
        forest.parts["leaves"]
        .to_pandas()
        .groupby(["tree_no", "leaf_no"])[["n", "mean_ty", "mean_tt"]]
        .sum()
    )
    node_totals = defaultdict(lambda: np.zeros(3))
    for (tree, leaf), n, mean_ty, mean_tt in leaves.itertuples():
        for shift in range(leaf.bit_length()):
            node_totals[tree, leaf >> shift] += n, n * mean_ty, n * mean_tt
    _, total_ty, total_tt = sum(
        (total for (_, node), total in node_totals.items() if node == 1), np.zeros(3)
    )
    base_effect = float(total_ty / total_tt) if total_tt else None
    deviations = {
        node: (ty - (base_effect or 0) * tt) / n
        for node, (n, ty, tt) in node_totals.items()
    }

    split_features = {
        (row["tree_no"], row["node_no"]): row["feature"]
        for row in forest.parts["splits"].to_pylist()
    }
    leaf_values = np.zeros((len(router.leaves), 2 + len(forest.features)))
    for row, (tree, node) in zip(leaf_values, router.leaves, strict=True):
        if (tree, node) in deviations:
            row[:2] = node_totals[tree, node][1:] / node_totals[tree, node][0]
            for child in (node >> shift for shift in range(node.bit_length() - 1)):
                feature_index = forest.features.index(split_features[tree, child // 2])
                row[2 + feature_index] += (
                    deviations[tree, child] - deviations[tree, child // 2]
                )
    return base_effect, leaf_values


def with_contributions(forest: HonestForestModel, df: DataFrame) -> DataFrame:
    """Add ``tau_hat`` and its additive decomposition into ``base_effect`` and per-feature ``contributions``.

    At each split on a decision path, the change in the node's deviation from the overall effect is attributed to the
    split feature. Contributions are precomputed per leaf, so explaining costs little more than scoring.
    """
    router = LeafRouter(
        forest.parts["splits"],
        forest.features,
        forest.parts["leaves"]["tree_no"].to_pylist(),
    )
    base_effect, leaf_values = _compute_leaf_contributions(forest, router)

    @F.arrow_udf("array<double>")
    def sum_leaf_values(*inputs: pa.Array) -> pa.Array:
        sums = np.zeros((len(inputs[0]), leaf_values.shape[1]))
        for leaf_indices in router.route(as_matrix(inputs)):
            sums += leaf_values.take(leaf_indices, axis=0)
        return pa.FixedSizeListArray.from_arrays(
            sums.ravel(), leaf_values.shape[1]
        ).cast(pa.list_(pa.float64()))

    sums = F.col("_sums")
    n_features = len(forest.features)
    contributions = F.transform(
        F.slice(sums, 3, n_features),
        lambda contribution: F.try_divide(contribution, sums[1]),
    )
    output_cols = {
        "tau_hat": F.try_divide(sums[0], sums[1]),
        "base_effect": F.lit(base_effect).cast("double"),
    }
    # Exploding a single-element array stops the optimizer from duplicating the UDF into filters on its result.
    scored_df = df.withColumn(
        "_sums", F.explode(F.array(sum_leaf_values(*as_doubles(forest.features))))
    )
    return scored_df.withColumns(output_cols | {"contributions": contributions}).drop(
        "_sums"
    )
