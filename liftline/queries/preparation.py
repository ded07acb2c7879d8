"""Queries that sample, split and transform experiment data for modelling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftline.functions.values import is_binary
from liftline.operators import sampling, summaries
from liftline.plans import prepare
from liftline.runtime import literal_table
from liftline.settings import TEST, TRAIN, VAL, Roles, Settings
from liftline.sources.store import Store
from liftline.sources.tables import Tables

# The default sample fits on a single machine; the small one is for manual inspection.
SAMPLE_SIZES = {"in_default": 2_000_000, "in_small": 1_000}
# Range of positive outcomes per leaf needed for a stable effect estimate.
TARGET_POSITIVES = (20, 30)


def prepare_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate, split (stratified 70/10/20) and transform the units; return the saved splits with class weights."""
    store = Store.scratch(spark, "prepare")
    splits_df = prepare.prepare(Tables(spark, data_dir).units(), store)
    weights = prepare.read_class_weights(store)
    weight_columns = ("weight_visit", "weight_conversion")
    return splits_df.withColumns(
        {name: F.lit(weights[name]).cast("double") for name in weight_columns}
    )


def subsample_n(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each unit's membership in reproducible random samples of 2,000,000 and 1,000 units."""
    units_df = Tables(spark, data_dir).units()
    seed = Settings().seed
    sample_flags = (
        sampling.in_sample(units_df, size, "unit_id", seed).alias(name)
        for name, size in SAMPLE_SIZES.items()
    )
    return units_df.select("unit_id", *sample_flags)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign units to exact-size train, validation and test splits, stratified by treatment and visit."""
    split_df = sampling.stratified_split(
        Tables(spark, data_dir).units().where(is_binary("treatment", "visit"))
    )
    return split_df.select(
        "unit_id", F.concat_ws("_", "treatment", "visit").alias("stratum"), "split"
    )


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split all units 80/20 into train and test sets, without stratification."""
    return sampling.random_split(Tables(spark, data_dir).units()).select(
        "unit_id", "split"
    )


def save_and_read_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the valid units by cohort and read the validation split back."""
    store = Store.scratch(spark, "splits")
    prepare.save_splits(Tables(spark, data_dir).usable_units(), "cohort", store)
    return prepare.read_split(store, VAL)


def split_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each cohort's size and rates, to check that the cohorts are comparable."""
    return summaries.split_rates(Tables(spark, data_dir).usable_units(), "cohort")


def shift_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each skewed feature's shift and count holdout and prospect values outside the shifted log's domain."""
    tables = Tables(spark, data_dir)
    transform = prepare.fit_shifts(
        tables.usable_units(TRAIN), Store.scratch(spark, "shifts")
    )
    holdout_counts = transform.count_out_of_range(tables.usable_units(VAL, TEST))
    prospect_counts = transform.count_out_of_range(
        tables.read("prospects"), key="prospect_id"
    )
    rows = [
        (
            stats.feature,
            stats.train_min,
            stats.n_non_positive,
            stats.shift,
            holdout_counts[stats.feature],
            prospect_counts[stats.feature],
        )
        for stats in transform.summary
    ]
    summary_schema = (
        "feature string, train_min double, n_non_positive long, shift double"
    )
    return literal_table(
        spark, rows, f"{summary_schema}, n_out_holdout long, n_out_prospects long"
    )


def preprocess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shift and log-transform the valid units' skewed features, using shifts fitted on the training cohort."""
    units_df = (
        Tables(spark, data_dir)
        .usable_units()
        .select("unit_id", "cohort", *Roles().required)
    )
    return prepare.fit_transform(units_df, "cohort", Store.scratch(spark, "preprocess"))


def class_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each outcome's positive-class weight on the training cohort, save it as JSON and read it back."""
    store = Store.scratch(spark, "weights")
    prepare.save_class_weights(Tables(spark, data_dir).usable_units(TRAIN), store)
    weights = tuple(prepare.read_class_weights(store).values())
    return literal_table(
        spark, [weights], "n_train long, weight_visit double, weight_conversion double"
    )


def min_leaf_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum leaf sizes that give 20 and 30 expected positives for each outcome."""
    return summaries.min_leaf_sizes(
        Tables(spark, data_dir).usable_units(TRAIN), TARGET_POSITIVES
    )
