"""Queries that evaluate effect estimates and predictions against observed experiment data."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftline.functions.values import is_finite
from liftline.models import CausalForest
from liftline.models.base import fit_balanced, score_all
from liftline.models.transformed_outcome import TransformedOutcomeLearner
from liftline.operators import (
    agreement,
    backtests,
    bootstrap,
    panels,
    qini,
    quartiles,
    recalibration,
    roc,
    scores,
)
from liftline.operators.joins import fill_missing_keys
from liftline.plans import evaluate
from liftline.plans.prepare import prepare
from liftline.plans.train import train
from liftline.runtime import materialize
from liftline.settings import TEST, TRAIN, Policy, Roles, Settings
from liftline.sources.store import Store
from liftline.sources.tables import Tables

# Campaigns are small, so their Qini curves use fewer bins.
CAMPAIGN_BINS = 20
PILOT_POLICY = Policy(budget=100)


def _load_scored_units(tables: Tables, roles: Roles = Roles()) -> DataFrame:
    return scores.materialize_scored_units(
        tables.read("uplift_scores"), tables.units(), roles
    )


def evaluate_given_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank models by Qini area above the random-targeting baseline, using precomputed scores."""
    tables = Tables(spark, data_dir)
    return evaluate.evaluate_scores(
        tables.read("uplift_scores"), tables.units(), Store.scratch(spark, "evaluate")
    )


def evaluate_saved_models(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Fit the four uplift models on untransformed features, save and reload them, and rank their test Qini curves."""
    settings = replace(
        settings, roles=replace(settings.roles, skewed=()), keep_cohorts=True
    )
    store = Store.scratch(spark, "evaluate")
    prepare(Tables(spark, data_dir).units(), store, settings)
    train(store, settings)
    ranking_df = evaluate.evaluate_models(store, settings).select(
        "model", "auuc", "model_rank"
    )
    return (
        store.read("qini_curves")
        .select("model", "k", "proportion", "gain")
        .join(ranking_df, "model")
    )


def custom_learner_evaluation(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Compare a custom linear learner with the causal forest on Qini area, calibration and a small-budget backtest."""
    tables = Tables(spark, data_dir)
    models = fit_balanced(
        [TransformedOutcomeLearner, CausalForest], tables.usable_units(TRAIN), settings
    )
    scored_df = materialize(
        score_all(
            models.values(),
            tables.usable_units(TEST),
            ["unit_id", "treatment", "visit"],
        )
    )
    ranking_df = qini.rank_models(qini.qini_areas(qini.qini_curves(scored_df))).drop(
        "n_positive"
    )
    calibration_df = scores.calibration_table(scored_df).select(
        "model", "mean_tau", "empirical_ate"
    )
    backtest_df = backtests.backtest_budgets(scored_df, [PILOT_POLICY]).drop(
        "cost_per_contact", "value_per_outcome"
    )
    return ranking_df.join(calibration_df, "model").join(backtest_df, "model")


def attach_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each model's precomputed scores join one-to-one with the test units."""
    tables = Tables(spark, data_dir)
    return scores.alignment_report(
        tables.read("uplift_scores"), tables.units().where(F.col("cohort") == TEST)
    )


def calibration_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's mean predicted effect with the observed effect on the same units."""
    tables = Tables(spark, data_dir)
    return scores.calibration_table(
        scores.join_scores_to_units(tables.read("uplift_scores"), tables.units())
    )


def calibration_slope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's calibration slope of observed against predicted effects."""
    tables = Tables(spark, data_dir)
    return scores.calibration_slopes(
        scores.join_scores_to_units(tables.read("uplift_scores"), tables.units())
    )


def uplift_by_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and observed uplift by model and score decile."""
    return scores.uplift_by_decile(_load_scored_units(Tables(spark, data_dir)))


def qini_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's Qini curve with per-model and shared random-targeting baselines."""
    curves_df = qini.with_baseline(
        qini.qini_curves(_load_scored_units(Tables(spark, data_dir)))
    )
    return curves_df.drop("final_gain", "n", "n_positive")


def approx_qini_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's Qini curve using approximate score thresholds instead of exact ranks."""
    return qini.approximate_qini_curves(_load_scored_units(Tables(spark, data_dir)))


def bootstrap_auuc_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap confidence intervals for Qini areas, to assess whether differences between models are significant."""
    return bootstrap.bootstrap_qini_intervals(
        _load_scored_units(Tables(spark, data_dir))
    )


def campaign_auuc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's Qini area and rank within each campaign."""
    tables = Tables(spark, data_dir)
    group_keys = ["campaign_id", "model"]
    units_df = tables.units().dropna(subset="campaign_id")
    scored_df = scores.materialize_scored_units(
        tables.read("uplift_scores"), units_df, keep=["campaign_id"]
    )
    auuc_df = qini.qini_areas(
        qini.qini_curves(scored_df, n_bins=CAMPAIGN_BINS, by=group_keys), group_keys
    )
    return qini.rank_models(auuc_df, within=["campaign_id"]).drop("n_positive")


def conversion_auuc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's Qini area on conversions, to check whether visit rankings transfer to that outcome."""
    roles = Roles().for_secondary_outcome()
    curves_df = qini.qini_curves(
        _load_scored_units(Tables(spark, data_dir), roles), roles
    )
    return qini.qini_areas(curves_df).withColumnRenamed("n_positive", "n_conversions")


def quartile_score_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the models' predicted uplift with the observed uplift in each feature quartile."""
    tables = Tables(spark, data_dir)
    return quartiles.quartile_alignment(
        tables.read("uplift_scores"), tables.usable_units()
    )


def model_rank_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise rank agreement between models and the overlap of their targets under a small budget."""
    return agreement.rank_agreement(
        Tables(spark, data_dir).read("uplift_scores"), PILOT_POLICY.n_targeted
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact ROC AUC for the precomputed propensity (on treatment) and each arm's response model (on visits)."""
    tables = Tables(spark, data_dir)
    treatment = F.col("treatment")
    labels_by_score = {
        "p_treated": treatment,
        "mu1": F.when(treatment == 1, F.col("visit")),
        "mu0": F.when(treatment == 0, F.col("visit")),
    }
    score_structs = (
        F.struct(
            F.lit(name).alias("score_name"),
            F.col(name).alias("score"),
            label.alias("label"),
        )
        for name, label in labels_by_score.items()
    )
    unpivoted_df = (
        tables.read("base_predictions")
        .join(tables.units(), "unit_id")
        .select(F.inline(F.array(*score_structs)))
    )
    auc_df = roc.roc_areas(unpivoted_df, "score", "label", by=["score_name"])
    return fill_missing_keys(
        auc_df, ["n_positive", "n_negative"], score_name=list(labels_by_score)
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full ROC curve for predicting treatment from the precomputed propensity score."""
    return roc.roc_curve(
        Tables(spark, data_dir).predictions_with("treatment"), "p_treated", "treatment"
    )


def shared_unit_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank models on the units scored by all of them, then rerank as the lowest-coverage models are excluded."""
    return panels.panel_leaderboard(_load_scored_units(Tables(spark, data_dir)))


def recalibrate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate the precomputed scores to observed effects with a monotonic mapping."""
    tables = Tables(spark, data_dir)
    store = Store.scratch(spark, "recalibration")
    finite_scores_df = tables.read("uplift_scores").where(is_finite("tau_hat"))
    joined_df = materialize(
        scores.join_scores_to_units(finite_scores_df, tables.units(), how="left")
    )
    joined_df = joined_df.withColumn("in_fit", F.isnotnull("visit"))
    calibration_maps_df = store.write(
        "score_maps", recalibration.fit_calibration_maps(joined_df.where("in_fit"))
    )
    calibrated_df = recalibration.apply_calibration_maps(
        joined_df.select("model", "unit_id", "tau_hat", "in_fit"), calibration_maps_df
    )
    return store.write("calibrated_scores", calibrated_df)
