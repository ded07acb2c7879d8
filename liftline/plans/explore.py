"""Exploratory data analysis of an experiment, run before fitting an effect model."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftline.models.predictors import with_boosted_propensity
from liftline.operators.correlation import correlation_matrix, filter_correlated_pairs
from liftline.operators.density import feature_densities, propensity_densities
from liftline.operators.distributions import (
    distribution_profile,
    unpivot_features_by_arm,
)
from liftline.operators.joins import fill_missing_keys
from liftline.operators.quartiles import quartile_uplift
from liftline.operators.roc import roc_areas, roc_curve
from liftline.operators.sampling import random_split
from liftline.operators.summaries import class_balance
from liftline.operators.validation import require_columns, unit_status, usable_units
from liftline.runtime import run_in_parallel, materialize
from liftline.settings import TEST, TRAIN, Roles, Settings
from liftline.sources.store import Store

# Uplift is compared at this precision, so that floating-point error cannot determine the peak quartile.
UPLIFT_DECIMALS = 14


def explore(
    units: DataFrame, store: Store, settings: Settings = Settings()
) -> DataFrame:
    """Profile the usable units, write the tables for the standard charts, and return a per-feature summary.

    The summary has each feature's mean per arm, the number of features it is strongly correlated with, its quartile of
    highest uplift for each outcome, and the ROC AUC of predicting treatment from all features.
    """
    roles = settings.roles
    usable = usable_units(
        require_columns(units, [roles.unit_id, *roles.required]), roles
    )
    reports = {
        "unit_statuses": lambda: units.groupBy(unit_status(roles).alias("status")).agg(
            F.count("*").alias("n")
        ),
        "feature_distributions": lambda: distribution_profile(usable, roles),
        "feature_densities": lambda: feature_densities(
            unpivot_features_by_arm(usable, roles), roles.treatment
        ),
        "class_balance": lambda: class_balance(usable, roles),
        "correlations": lambda: correlation_matrix(usable, roles.features),
        "quartile_uplift": lambda: quartile_uplift(usable, roles),
    }
    steps = {
        "reports": partial(_publish, store, reports),
        "positivity": partial(_check_positivity, usable, store, settings),
    }
    run_in_parallel(store.spark, steps)
    store.write(
        "correlated_pairs",
        filter_correlated_pairs(store.read("correlations"), roles.features),
    )
    return store.write("feature_summary", _summarise(store, roles))


def _publish(store: Store, reports: dict[str, Callable[[], DataFrame]]) -> None:
    def write_report(name: str) -> None:
        store.write(name, reports[name]())

    run_in_parallel(
        store.spark, {name: partial(write_report, name) for name in reports}
    )


def _check_positivity(usable: DataFrame, store: Store, settings: Settings) -> None:
    treatment = settings.roles.treatment
    split_units = random_split(usable, settings)
    train, test = (
        split_units.where(F.col("split") == split) for split in (TRAIN, TEST)
    )
    holdout = materialize(
        with_boosted_propensity(train, test, settings).select(treatment, "propensity")
    )
    reports = {
        "positivity_auc": roc_areas,
        "positivity_roc": roc_curve,
        "propensity_densities": propensity_densities,
    }
    _publish(
        store,
        {
            name: partial(report, holdout, "propensity", treatment)
            for name, report in reports.items()
        },
    )


def _summarise(store: Store, roles: Roles) -> DataFrame:
    arms = {"mean_treated": 1, "mean_control": 0}
    means = (
        F.max(F.when(F.col(roles.treatment) == arm, F.col("mean"))).alias(name)
        for name, arm in arms.items()
    )
    correlated = store.read("correlated_pairs").select(
        F.explode(F.array("feature_a", "feature_b")).alias("feature")
    )
    sort_key = F.struct(F.round("uplift", UPLIFT_DECIMALS), -F.col("quartile"))
    peak_quartiles = (
        F.max_by("quartile", F.when(F.col("outcome") == outcome, sort_key)).alias(
            f"peak_{outcome}_quartile"
        )
        for outcome in roles.outcomes
    )
    summary = (
        store.read("feature_distributions")
        .groupBy("feature")
        .agg(*means)
        .join(
            correlated.groupBy("feature").agg(
                F.count("*").cast("int").alias("n_correlated")
            ),
            "feature",
            "left",
        )
        .join(
            store.read("quartile_uplift")
            .dropna(subset="uplift")
            .groupBy("feature")
            .agg(*peak_quartiles),
            "feature",
            "left",
        )
    )
    auc = store.read("positivity_auc").select("auc").scalar()
    return fill_missing_keys(
        summary, ["n_correlated"], feature=roles.features
    ).withColumn("positivity_auc", auc)
