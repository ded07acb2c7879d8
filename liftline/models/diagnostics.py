"""Model diagnostics for measuring generalization and tuning hyperparameters."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import replace
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftline.functions.effects import imputed_effect
from liftline.models.base import (
    UpliftLearner,
    UpliftModel,
    balancing_weight,
    score_all,
    prepare_training_set,
)
from liftline.models.causal_forest import grow_forest, materialize_residuals
from liftline.models.components import (
    BoostedClassifier,
    fit_boosted_classifier,
    predict,
)
from liftline.models.honest_leaves import HonestForestModel
from liftline.models.trees import LeafRouter, as_doubles, as_matrix, export_trees
from liftline.operators.qini import qini_areas, qini_curves
from liftline.operators.sampling import with_folds
from liftline.operators.scores import calibration_table
from liftline.runtime import run_in_parallel, materialize
from liftline.settings import Roles, Settings


def cross_validated_scores(
    df: DataFrame,
    learner_class: type[UpliftLearner],
    settings: Settings = Settings(),
    n_folds: int = 5,
) -> DataFrame:
    """Add a ``fold`` and an out-of-fold ``tau_hat``. Each model and its class weight use only the other folds."""
    roles = settings.roles
    strata = [roles.treatment, roles.outcome]
    folds_df = with_folds(
        prepare_training_set(df, roles), n_folds, strata, roles.unit_id, settings.seed
    )

    def score_fold(fold: int) -> DataFrame:
        train_df = folds_df.where(F.col("fold") != fold)
        model = learner_class(settings, balancing_weight(train_df, roles)).fit_stored(
            train_df
        )
        return model.transform(folds_df.where(F.col("fold") == fold))

    scored_folds = run_in_parallel(
        df.sparkSession, {fold: partial(score_fold, fold) for fold in range(n_folds)}
    )
    return reduce(DataFrame.unionByName, scored_folds.values())


def weight_inflation(train_df: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Measure the bias introduced by class weights, which is why the X-learner ignores them.

    Each arm's response model is fitted with and without the class weight. The result reports that arm's observed
    outcome rate, along with the model's mean prediction and mean imputed effect on the other arm.
    """
    roles = settings.roles
    prepared_df = prepare_training_set(train_df, roles)
    class_weight = balancing_weight(prepared_df, roles)
    outcome_rates = dict(
        prepared_df.groupBy(roles.treatment).avg(roles.outcome).collect()
    )

    def evaluate_arm(arm: int, weighted: bool) -> DataFrame:
        in_arm = F.col(roles.treatment) == arm
        weight = class_weight if weighted else 1.0
        model = fit_boosted_classifier(
            prepared_df.where(in_arm), roles.features, roles.outcome, settings, weight
        )
        return predict(
            model, prepared_df.where(~in_arm), roles.features, "prediction"
        ).agg(
            F.lit(arm).alias(roles.treatment),
            F.lit(weighted).alias("weighted"),
            F.lit(weight).cast("double").alias("class_weight"),
            F.lit(outcome_rates[arm]).alias(f"{roles.outcome}_rate"),
            F.avg("prediction").alias("mean_prediction"),
            F.avg(imputed_effect(roles.treatment, roles.outcome, "prediction")).alias(
                "mean_imputed"
            ),
        )

    tasks = {
        (arm, weighted): partial(evaluate_arm, arm, weighted)
        for arm in (0, 1)
        for weighted in (False, True)
    }
    return reduce(
        DataFrame.unionByName, run_in_parallel(train_df.sparkSession, tasks).values()
    )


def leaf_size_sweep(
    train_df: DataFrame,
    val_df: DataFrame,
    leaf_sizes: Sequence[int],
    settings: Settings = Settings(),
) -> DataFrame:
    """Fit a causal forest per minimum leaf size and report the range and Qini area of its estimates on ``val_df``.

    The residuals do not depend on the leaf size, so all forests share one cross-fit.
    """
    roles = settings.roles
    prepared_df = prepare_training_set(train_df, roles)
    outcome_rate = prepared_df.agg(F.avg(roles.outcome)).first()[0]
    residuals = materialize_residuals(prepared_df, settings)

    def fit_forest(leaf_size: int) -> UpliftModel:
        trial_settings = replace(
            settings, forest=replace(settings.forest, min_leaf_size=leaf_size)
        )
        return HonestForestModel(
            str(leaf_size), roles.features, grow_forest(residuals, trial_settings)
        )

    forests = run_in_parallel(
        train_df.sparkSession,
        {leaf_size: partial(fit_forest, leaf_size) for leaf_size in leaf_sizes},
    )
    scored_df = materialize(
        score_all(
            forests.values(), val_df, [roles.unit_id, roles.treatment, roles.outcome]
        )
    )
    auuc_df = qini_areas(qini_curves(scored_df, roles, settings.qini_bins)).select(
        "model", "auuc"
    )
    report_df = calibration_table(scored_df, roles).join(auuc_df, "model")
    leaf_size = F.col("model").cast("int")
    return report_df.select(
        leaf_size.alias("min_leaf_size"),
        F.col("n").alias("n_val"),
        (leaf_size * outcome_rate).alias("expected_positives"),
        "mean_tau",
        "min_tau",
        "max_tau",
        "auuc",
    )


def learning_curve(
    model: BoostedClassifier,
    train_df: DataFrame,
    val_df: DataFrame,
    roles: Roles = Roles(),
) -> DataFrame:
    """Compute log loss and calibration after each boosting round, using only the first ``n_rounds`` trees.

    The model's intercept is excluded because it was fitted after the last tree. Tree predictions are accumulated in a
    single pass over the data, so no tree is scored twice.
    """
    splits, predictions = export_trees(
        train_df.sparkSession, model.trees, roles.features
    )
    router = LeafRouter(splits, roles.features, range(model.trees.getNumTrees))
    tree_weights = model.trees.treeWeights
    # The margin of Spark's GBT classifier is half the log-odds.
    leaf_log_odds = np.array(
        [
            2 * tree_weights[tree] * predictions[tree, node]
            for tree, node in router.leaves
        ]
    )

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = as_matrix(batch.columns)
            outcome = values[-1]
            log_odds = np.zeros(batch.num_rows)
            totals = []
            for n_rounds, leaf_indices in enumerate(router.route(values), start=1):
                log_odds += leaf_log_odds[leaf_indices]
                log_normalizer = np.logaddexp(0, log_odds)
                loss = log_normalizer - outcome * log_odds
                probability = np.exp(log_odds - log_normalizer)
                totals.append(
                    {
                        "n_rounds": n_rounds,
                        "n": batch.num_rows,
                        "loss": loss.sum(),
                        "p": probability.sum(),
                    }
                )
            yield pa.RecordBatch.from_pylist(totals)

    def compute_curve(df: DataFrame, prefix: str) -> DataFrame:
        input_df = df.select(*as_doubles([*roles.features, roles.outcome]))
        totals_df = input_df.mapInArrow(
            aggregate_batches, "n_rounds long, n long, loss double, p double"
        )
        return totals_df.groupBy(F.col("n_rounds").cast("int").alias("n_rounds")).agg(
            (F.sum("loss") / F.sum("n")).alias(f"{prefix}_loss"),
            (F.sum("p") / F.sum("n")).alias(f"{prefix}_mean_prediction"),
        )

    curves_df = (
        compute_curve(train_df, "train")
        .drop("train_mean_prediction")
        .join(compute_curve(val_df, "val"), "n_rounds", "left")
    )
    return curves_df.withColumn(
        f"val_{roles.outcome}_rate", val_df.agg(F.avg(roles.outcome)).scalar()
    )
