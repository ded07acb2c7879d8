"""Queries for exploratory analysis of an experiment before fitting uplift models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftline.operators import (
    average_effects,
    density,
    distributions,
    quartiles,
    readouts,
    summaries,
)
from liftline.operators import correlation as correlations
from liftline.operators.skew_transform import SkewTransform
from liftline.plans.explore import explore
from liftline.settings import TRAIN, Roles, Settings
from liftline.sources.store import Store
from liftline.sources.tables import Tables

ROLES = Roles()
# Target minimum detectable effect on a campaign's visit rate: one percentage point.
TARGET_EFFECT = 0.01


def explore_experiment(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Write balance, positivity, class imbalance, correlation and quartile uplift reports; summarize per feature."""
    return explore(
        Tables(spark, data_dir).units(), Store.scratch(spark, "explore"), settings
    )


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and percentage of each value of treatment, visit and conversion."""
    return summaries.class_balance(Tables(spark, data_dir).units())


def ate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the average treatment effect (ATE) and standard error for each outcome, overall and per cohort."""
    return average_effects.effects_by_cohort(Tables(spark, data_dir).units())


def adjusted_ate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the unadjusted ATE on visits with estimates adjusted for propensity and predicted response."""
    return average_effects.adjusted_effects(
        Tables(spark, data_dir).predictions_with("treatment", "visit")
    )


def campaign_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate treatment effects and check for sample ratio mismatch in each campaign."""
    tables = Tables(spark, data_dir)
    return average_effects.effects_by_campaign(tables.units(), tables.read("campaigns"))


def campaign_detectable_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each campaign's minimum detectable visit effect and the sample size to detect one percentage point."""
    return average_effects.detectable_effects(
        Tables(spark, data_dir).units(), TARGET_EFFECT
    )


def shrunken_campaign_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply shrinkage to each campaign's visit effect, so that small and large campaigns can be ranked together."""
    return readouts.shrunken_effects(Tables(spark, data_dir).units())


def sequential_campaign_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each campaign's visit effect by day, with sequential confidence intervals that allow early stopping."""
    return readouts.sequential_intervals(Tables(spark, data_dir).units(), TARGET_EFFECT)


def missing_outcome_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute worst-case bounds on each treatment effect, given the missing or invalid outcomes."""
    return readouts.missing_outcome_bounds(Tables(spark, data_dir).units())


def correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation matrix of the features."""
    return correlations.correlation_matrix(
        Tables(spark, data_dir).units(), ROLES.features
    )


def correlated_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the strongly correlated feature pairs."""
    return correlations.correlated_pairs(
        Tables(spark, data_dir).units(), ROLES.features
    )


def quartile_cut(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each unit to an equal-frequency quartile of each feature."""
    quartiles_df = quartiles.feature_quartiles(Tables(spark, data_dir).units())
    return quartiles_df.select(
        "unit_id",
        *(F.col(name).alias(f"q{index}") for index, name in enumerate(ROLES.features)),
    )


def quartile_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the observed uplift by feature quartile for both outcomes."""
    return quartiles.quartile_uplift(Tables(spark, data_dir).usable_units())


def persuadable_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute observed visit rates by quartile of predicted baseline response and of predicted effect."""
    return quartiles.persuadable_segments(
        Tables(spark, data_dir).predictions_with("treatment", "visit")
    )


def distribution_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's moments and exact quartiles per arm."""
    return distributions.distribution_profile(Tables(spark, data_dir).units())


def transformed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each skewed feature per arm of the training cohort, before and after the skew transform."""
    train_df = Tables(spark, data_dir).usable_units(TRAIN)
    return distributions.transform_profile(
        train_df, SkewTransform(ROLES.skewed).fit(train_df)
    )


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate percentiles 1 to 99 of each feature per arm in a single scan, within a rank error of 0.1%."""
    return distributions.approximate_percentiles(Tables(spark, data_dir).units())


def feature_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 50-bin histogram of each feature per arm."""
    return distributions.histograms(Tables(spark, data_dir).units())


def feature_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each feature's smoothed density per arm, to compare distributions and detect multimodality."""
    return density.feature_densities(
        distributions.unpivot_features_by_arm(Tables(spark, data_dir).units(), ROLES),
        "treatment",
    )


def propensity_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the smoothed density of the precomputed propensity score per arm, to check overlap."""
    return density.propensity_densities(
        Tables(spark, data_dir).predictions_with("treatment"), "p_treated", "treatment"
    )


def covariate_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each feature's mean, dispersion and overall distribution between the arms."""
    return distributions.covariate_balance(Tables(spark, data_dir).units())


def prospect_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-feature drift between the training cohort and the prospects."""
    tables = Tables(spark, data_dir)
    return distributions.compute_feature_drift(
        tables.units().where(F.col("cohort") == TRAIN), tables.prospects()
    )
