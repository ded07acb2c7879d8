"""Leaf-level treatment effect estimation and scoring for trees with fixed splits.

Given treatment and outcome residuals t and y, a leaf's effect is mean(t * y) / mean(t * t). A forest sums the
numerators and denominators across a unit's leaves before dividing (Athey, Tibshirani and Wager 2019). The estimates
are honest if the estimation sample is disjoint from the sample used to choose the splits.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from liftline.functions.effects import expected_outcome
from liftline.functions.values import is_binary, is_finite
from liftline.models.base import UpliftModel
from liftline.models.trees import LeafRouter, as_doubles, as_matrix, collect_model_table
from liftline.settings import Roles

RESIDUALS = ("treatment_residual", "outcome_residual")
# Number of running sums per batch, sized to stay in the CPU cache while accumulating over all trees.
SUMS_BATCH_SIZE = 2**14


def _select_grouped_units(
    values: np.ndarray, group_ids: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the columns of ``values`` with a non-null group ID, and those IDs. Zero-copy if there are no nulls."""
    if group_ids.null_count:
        values = values.compress(
            group_ids.is_valid().to_numpy(zero_copy_only=False), axis=1
        )
        group_ids = group_ids.drop_null()
    return values, group_ids.to_numpy()


def leaf_totals(
    residuals: DataFrame,
    splits: pa.Table,
    features: Sequence[str],
    group_col_by_tree: Mapping[int, str],
    n_groups: int,
) -> DataFrame:
    """Aggregate the unit count ``n`` and the sums ``ty`` and ``tt`` for each non-empty leaf and ``group``.

    ``group_col_by_tree`` maps each tree to its group ID column; units with a null group ID are excluded from that
    tree. Each task pre-aggregates its partition by leaf, so rows are never duplicated per tree.
    """
    router = LeafRouter(splits, features, group_col_by_tree)
    group_cols = sorted(set(group_col_by_tree.values()))
    leaf_keys = np.array(router.leaves, dtype=np.int64).reshape(-1, 2)
    n_buckets = len(router.leaves) * n_groups

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = {
            "n": np.zeros(n_buckets, dtype=np.int64),
            "ty": np.zeros(n_buckets),
            "tt": np.zeros(n_buckets),
        }
        for batch in batches:
            values = as_matrix(batch.columns[: len(features) + len(RESIDUALS)])
            for group_col in group_cols:
                sample, group_ids = _select_grouped_units(values, batch[group_col])
                t, y = sample[len(features) :]
                increments = {"n": 1, "ty": t * y, "tt": t * t}
                tree_ids = [
                    tree
                    for tree in group_col_by_tree
                    if group_col_by_tree[tree] == group_col
                ]
                for leaf_indices in router.route(sample, tree_ids):
                    buckets = leaf_indices * n_groups + group_ids
                    for stat, increment in increments.items():
                        np.add.at(totals[stat], buckets, increment)
        nonempty_buckets = np.flatnonzero(totals["n"])
        leaf_indices, group_ids = np.divmod(nonempty_buckets, n_groups)
        key_cols = {
            "tree_no": leaf_keys[leaf_indices, 0],
            "leaf_no": leaf_keys[leaf_indices, 1],
            "group": group_ids,
        }
        yield pa.record_batch(
            key_cols | {name: total[nonempty_buckets] for name, total in totals.items()}
        )

    return (
        residuals.select(*as_doubles([*features, *RESIDUALS]), *group_cols)
        .mapInArrow(
            aggregate_partition,
            "tree_no long, leaf_no long, group long, n long, ty double, tt double",
        )
        .groupBy("tree_no", "leaf_no", "group")
        .agg(*(F.sum(name).alias(name) for name in ("n", "ty", "tt")))
    )


def as_moments(totals_df: DataFrame) -> DataFrame:
    """Convert the sums from ``leaf_totals`` to ``mean_ty`` and ``mean_tt``, and rename ``group`` to ``error_group``.

    Each value is the group's contribution to the leaf mean, so with a single group it equals the leaf mean.
    """
    leaf_size = F.sum("n").over(Window.partitionBy("tree_no", "leaf_no"))
    means = ((F.col(name) / leaf_size).alias(f"mean_{name}") for name in ("ty", "tt"))
    return totals_df.select(
        "tree_no", "leaf_no", F.col("group").alias("error_group"), "n", *means
    )


def leaf_moments(
    residuals: DataFrame,
    splits: pa.Table,
    features: Sequence[str],
    error_group: Column | int = 0,
    n_error_groups: int = 1,
) -> DataFrame:
    """Compute per-leaf moments, using all ``residuals`` as the estimation sample for every tree."""
    grouped_df = residuals.withColumn("error_group", F.lit(error_group))
    group_col_by_tree = dict.fromkeys(splits["tree_no"].to_pylist(), "error_group")
    return as_moments(
        leaf_totals(grouped_df, splits, features, group_col_by_tree, n_error_groups)
    )


def fill_leaves(
    splits_df: DataFrame,
    units_df: DataFrame,
    predictions_df: DataFrame,
    roles: Roles = Roles(),
) -> DataFrame:
    """Compute the ``leaf_moments`` and per-leaf ``effect`` for an externally trained forest.

    Invalid rows are dropped, and residuals are computed from the supplied ``p_treated``, ``mu0`` and ``mu1``.
    """
    valid_df = units_df.where(
        is_finite(*roles.features) & is_binary(roles.treatment, roles.outcome)
    )
    residuals = valid_df.join(
        predictions_df.where(is_finite("p_treated", "mu0", "mu1")), roles.unit_id
    ).select(
        *roles.features,
        (F.col(roles.treatment) - F.col("p_treated")).alias("treatment_residual"),
        (F.col(roles.outcome) - expected_outcome("p_treated", "mu0", "mu1")).alias(
            "outcome_residual"
        ),
    )
    leaves_df = leaf_moments(residuals, collect_model_table(splits_df), roles.features)
    return leaves_df.withColumn("effect", F.try_divide("mean_ty", "mean_tt"))


def _effect_and_error(moment_sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each unit's effect and standard error, or NaN where undefined.

    ``moment_sums`` holds each unit's two leaf moments per error group, summed over all trees.
    """
    ty = moment_sums[..., 0]
    tt = moment_sums[..., 1]
    n_groups = moment_sums.shape[1]
    weight = np.where(tt.any(axis=1), tt.sum(axis=1), np.nan)
    effect = ty.sum(axis=1) / weight
    sum_of_squares = ((ty - effect[:, None] * tt) ** 2).sum(axis=1)
    correction = n_groups / (n_groups - 1) if n_groups > 1 else np.nan
    return effect, np.sqrt(sum_of_squares * correction) / weight


def _moments_by_leaf(
    leaf_table: pa.Table, router: LeafRouter
) -> tuple[np.ndarray, np.ndarray]:
    """Return the two moments per error group and a mask of non-empty leaves, both in the router's leaf order."""
    leaf_keys = pd.MultiIndex.from_tuples(router.leaves, names=["tree_no", "leaf_no"])
    leaf_indices = leaf_keys.get_indexer(
        pd.MultiIndex.from_arrays(
            [leaf_table[name].to_numpy() for name in leaf_keys.names]
        )
    )
    if (leaf_indices < 0).any():
        raise KeyError(
            "The leaf table names nodes that are no leaves of the forest's splits"
        )
    group_ids = leaf_table["error_group"].to_numpy().astype(np.intp)
    moments = np.zeros((len(leaf_keys), group_ids.max(initial=0) + 1, 2))
    moments[leaf_indices, group_ids] = as_matrix(
        [leaf_table["mean_ty"], leaf_table["mean_tt"]]
    ).T
    return moments, np.bincount(leaf_indices, minlength=len(leaf_keys)) > 0


def _estimate_effects(
    moments: np.ndarray,
    is_nonempty: np.ndarray,
    leaf_indices_by_tree: Sequence[np.ndarray],
    n_units: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each unit's non-empty leaf count, effect and standard error, given its leaf in each tree."""
    n_trees = np.zeros(n_units, dtype=np.int32)
    effect = np.empty(n_units)
    std_error = np.empty(n_units)
    for leaf_indices in leaf_indices_by_tree:
        n_trees += is_nonempty[leaf_indices]
    batch_size = max(1, SUMS_BATCH_SIZE // (2 * moments.shape[1]))
    for start in range(0, n_units, batch_size):
        batch_slice = slice(start, start + batch_size)
        moment_sums = np.zeros((min(batch_size, n_units - start), *moments.shape[1:]))
        for leaf_indices in leaf_indices_by_tree:
            moment_sums += moments.take(leaf_indices[batch_slice], axis=0)
        effect[batch_slice], std_error[batch_slice] = _effect_and_error(moment_sums)
    return n_trees, effect, std_error


class HonestForestModel(UpliftModel):
    """A forest model defined by a ``splits`` table and a ``leaves`` table from ``leaf_moments``.

    In addition to ``tau_hat``, ``explain`` adds ``n_trees``, the number of trees in which the unit's leaf contains
    estimation units. If that is zero, ``tau_hat`` falls back to the optional one-row ``overall`` table, or to null.

    With multiple error groups it also adds ``std_error``. The groups are independent samples, so the variation in
    their contributions to the estimate measures its sampling error, conditional on the splits.
    """

    def _score(self, df: DataFrame) -> DataFrame:
        leaf_table = self.parts["leaves"]
        router = LeafRouter(
            self.parts["splits"],
            self.features,
            leaf_table["tree_no"].unique().to_pylist(),
        )
        moments, is_nonempty = _moments_by_leaf(leaf_table, router)
        n_groups = moments.shape[1]

        @F.arrow_udf("n_trees int, tau_hat double, std_error double")
        def estimate(*inputs: pa.Array) -> pa.Array:
            fields = _estimate_effects(
                moments,
                is_nonempty,
                list(router.route(as_matrix(inputs))),
                len(inputs[0]),
            )
            arrays = [pa.array(field, from_pandas=True) for field in fields]
            return pa.StructArray.from_arrays(
                arrays, ["n_trees", "tau_hat", "std_error"]
            )

        fallback_effect = (
            self.parts["overall"]["effect"][0].as_py()
            if "overall" in self.parts
            else None
        )
        result = F.col("_estimate")
        output_cols = {
            "n_trees": result["n_trees"],
            "tau_hat": F.coalesce(result["tau_hat"], F.lit(fallback_effect)),
        }
        if n_groups > 1:
            output_cols["std_error"] = result["std_error"]
        return (
            df.withColumn("_estimate", estimate(*as_doubles(self.features)))
            .withColumns(output_cols)
            .drop("_estimate")
        )


def forest_from_tables(
    splits_df: DataFrame, leaves_df: DataFrame, features: Sequence[str]
) -> HonestForestModel:
    """Build a forest model from a splits table and the corresponding leaf table from ``fill_leaves``."""
    parts = {
        "splits": collect_model_table(splits_df),
        "leaves": collect_model_table(leaves_df),
    }
    return HonestForestModel("stored_forest", features, parts)
