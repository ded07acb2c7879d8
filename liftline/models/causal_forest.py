"""An honest causal forest on cross-fitted residuals (Chernozhukov et al. 2018; Athey, Tibshirani and Wager 2019)."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial, reduce
from statistics import NormalDist
from typing import Any

import pyarrow as pa
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftline.functions.draws import random_group
from liftline.models.base import UpliftLearner
from liftline.models.binned import should_use_binning
from liftline.models.binned_forests import grow_splits
from liftline.models.components import (
    examples,
    fit_forest_classifiers,
    get_fit_semaphore,
    fit_trees,
    forest_params,
    predict,
)
from liftline.models.honest_leaves import (
    RESIDUALS,
    HonestForestModel,
    as_moments,
    leaf_totals,
)
from liftline.models.trees import SPLITS_SCHEMA, collect_model_table, export_trees
from liftline.operators.sampling import with_folds
from liftline.runtime import (
    run_in_parallel,
    materialize,
    get_or_compute,
    get_row_count,
    cache_row_count,
)
from liftline.settings import Settings

HALVES = (0, 1)
# Rows are sampled without replacement so that the minimum leaf size counts distinct units.
TREE_SUBSAMPLING_RATE = 0.9


def crossfit(train_df: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Compute outcome and treatment residuals from out-of-fold predictions.

    Each treatment arm is split into two ``fold``s, and random forests fitted on one score the other. Adds
    ``outcome_hat``, ``treatment_hat``, ``outcome_residual`` and ``treatment_residual`` to materialized training rows.
    """
    roles = settings.roles
    folds_df = with_folds(
        train_df, len(HALVES), [roles.treatment], roles.unit_id, settings.seed
    )
    labels = {"outcome": roles.outcome, "treatment": roles.treatment}
    fit = partial(
        fit_forest_classifiers,
        inputs=roles.features,
        labels=list(labels.values()),
        settings=settings,
    )
    fit_tasks = {
        fold: partial(fit, folds_df.where(F.col("fold") != fold)) for fold in HALVES
    }
    forests = run_in_parallel(train_df.sparkSession, fit_tasks)

    def compute_fold_residuals(fold: int) -> DataFrame:
        holdout_df = folds_df.where(F.col("fold") == fold)
        for role, label in labels.items():
            holdout_df = predict(
                forests[fold][label], holdout_df, roles.features, f"{role}_hat"
            )
            holdout_df = holdout_df.withColumn(
                f"{role}_residual", F.col(label) - F.col(f"{role}_hat")
            )
        return holdout_df

    return reduce(DataFrame.unionByName, map(compute_fold_residuals, HALVES))


def materialize_residuals(train_df: DataFrame, settings: Settings) -> DataFrame:
    """Materialize the residuals for ``grow_forest``, cached per training DataFrame and cross-fitting settings."""
    roles, forest = settings.roles, settings.forest
    cache_key = (
        "residuals",
        roles,
        settings.seed,
        forest.trees,
        forest.depth,
        forest.bins,
    )
    output_cols = roles.unit_id, *roles.features, *RESIDUALS
    residuals = get_or_compute(
        train_df,
        cache_key,
        lambda: materialize(crossfit(train_df, settings).select(*output_cols)),
    )
    return cache_row_count(residuals, get_row_count(train_df))


def choose_splits(
    residuals: DataFrame,
    split_filters: Mapping[range, Column],
    settings: Settings,
    min_leaf_size: int,
    subsampling_rate: float = 1,
) -> pa.Table:
    """Fit splits for groups of trees, sampling the rows that match each group's filter at ``subsampling_rate``.

    A regression tree on the label y / t with weight t * t minimises the sum of (y - effect * t) squared, so its
    splits separate units with different treatment effects.
    """
    spark, features, (t, y) = (
        residuals.sparkSession,
        settings.roles.features,
        map(F.col, RESIDUALS),
    )
    label = F.when(t != 0, y / t).otherwise(0)
    weight = t * t
    if should_use_binning(residuals, settings.forest.depth, settings.forest.bins):
        with get_fit_semaphore(settings):
            return grow_splits(
                residuals,
                label,
                weight,
                split_filters,
                settings,
                min_leaf_size,
                subsampling_rate,
            )

    def fit_group(tree_ids: range) -> pa.Table:
        split_df = residuals.where(split_filters[tree_ids])
        if split_df.isEmpty():
            return SPLITS_SCHEMA.empty_table()
        overrides = {
            "numTrees": len(tree_ids),
            "minInstancesPerNode": min_leaf_size,
            "subsamplingRate": subsampling_rate,
        }
        estimator = RandomForestRegressor(
            **(forest_params(settings) | overrides),
            bootstrap=False,
            featureSubsetStrategy="all",
            weightCol="weight",
        )
        model = fit_trees(
            estimator, examples(split_df, features, label, weight), settings
        )
        return export_trees(spark, model, features, tree_ids.start)[0]

    return pa.concat_tables(
        run_in_parallel(
            spark,
            {tree_ids: partial(fit_group, tree_ids) for tree_ids in split_filters},
        ).values()
    )


def overall_effect(residuals: DataFrame) -> pa.Table:
    """Return the overall effect as a one-row table, the fallback for units that only reach empty leaves."""
    t, y = map(F.col, RESIDUALS)
    return residuals.agg(
        F.coalesce(F.try_divide(F.sum(t * y), F.sum(t * t)), F.lit(0.0)).alias("effect")
    ).toArrow()


def grow_forest(residuals: DataFrame, settings: Settings) -> dict[str, pa.Table]:
    """Fit an honest forest and return the tables that make up an ``HonestForestModel``.

    The units are randomly split in half several times. Each half is the splitting sample for one group of trees, and
    the other half is that group's estimation sample. Groups therefore train on different data, and every unit is used
    for both splitting and estimation, but never in the same tree. All leaf statistics are aggregated in a single pass.
    """
    forest, roles = settings.forest, settings.roles
    n_groups = len(HALVES) * min(forest.halvings, forest.trees // len(HALVES))
    error_group = random_group(
        roles.unit_id, settings.seed, "errors", forest.error_groups
    )
    split_filters = {}
    estimation_cols = {}
    group_col_by_tree = {}
    for group in range(n_groups):
        repetition, half = divmod(group, len(HALVES))
        in_split_sample = (
            random_group(
                roles.unit_id, settings.seed, f"honesty {repetition}", len(HALVES)
            )
            == half
        )
        tree_ids = range(
            forest.trees * group // n_groups, forest.trees * (group + 1) // n_groups
        )
        split_filters[tree_ids] = in_split_sample
        estimation_cols[f"_fills_{group}"] = F.when(~in_split_sample, error_group)
        group_col_by_tree |= dict.fromkeys(tree_ids, f"_fills_{group}")

    splits = choose_splits(
        residuals, split_filters, settings, forest.min_leaf_size, TREE_SUBSAMPLING_RATE
    )
    totals_df = leaf_totals(
        residuals.withColumns(estimation_cols),
        splits,
        roles.features,
        group_col_by_tree,
        forest.error_groups,
    )
    return {
        "splits": splits,
        "leaves": collect_model_table(as_moments(totals_df)),
        "overall": overall_effect(residuals),
    }


class CausalForest(UpliftLearner):
    """A forest learner that splits directly on treatment effect heterogeneity.

    Class weights are ignored because they would bias the residuals. Set ``Forest.min_leaf_size`` based on the outcome
    rate; see ``summaries.min_leaf_sizes`` for the rule.
    """

    name = "causal_forest"
    model_class = HonestForestModel

    def _fit_parts(self, train_df: DataFrame) -> Mapping[str, Any]:
        return grow_forest(
            materialize_residuals(train_df, self.settings), self.settings
        )


def with_intervals(
    forest: HonestForestModel, df: DataFrame, confidence: float = 0.95
) -> DataFrame:
    """Score ``df`` and add ``ci_low``, ``ci_high`` and ``surely_positive`` (whether the lower bound is above zero).

    The confidence interval is for the mean effect in the unit's neighbourhood, as defined by the forest's leaves.
    """
    scored_df = forest.explain(df)
    if "std_error" not in scored_df.columns:
        raise ValueError(
            "Intervals need a forest that was fitted with Forest.error_groups above 1"
        )
    margin = NormalDist().inv_cdf((1 + confidence) / 2) * F.col("std_error")
    low = F.col("tau_hat") - margin
    high = F.col("tau_hat") + margin
    return scored_df.withColumns(
        {
            "ci_low": low,
            "ci_high": high,
            "surely_positive": F.coalesce(low > 0, F.lit(False)),
        }
    )
