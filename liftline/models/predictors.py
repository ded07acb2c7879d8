"""Response and propensity models for experiment data."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftline.functions.draws import random_uniform
from liftline.models.base import prepare_training_set
from liftline.models.causal_forest import CausalForest
from liftline.models.components import (
    BoostedClassifier,
    fit_boosted_classifier,
    fit_logistic,
    has_converged,
    predict,
    materialize_training_rows,
)
from liftline.runtime import run_in_parallel, cache_row_count
from liftline.settings import Roles, Settings

# Default propensity score when the training set is empty.
UNINFORMED_PROPENSITY = 0.5


def _fit_boosted(
    train_df: DataFrame, label: str, settings: Settings, weight: float | None
) -> BoostedClassifier:
    roles, n_units = settings.roles, train_df.count()
    prepared_df = cache_row_count(
        materialize_training_rows(
            train_df, [*roles.features, label], roles.unit_id, n_units
        ),
        n_units,
    )
    return fit_boosted_classifier(prepared_df, roles.features, label, settings, weight)


def fit_response_model(
    train_df: DataFrame,
    settings: Settings = Settings(),
    positive_weight: float | None = None,
) -> BoostedClassifier:
    """Fit a gradient-boosted outcome model that ignores treatment, as used for ranking in conventional targeting."""
    return _fit_boosted(train_df, settings.roles.outcome, settings, positive_weight)


def with_boosted_propensity(
    train_df: DataFrame, df: DataFrame, settings: Settings = Settings()
) -> DataFrame:
    """Add ``propensity`` to ``df`` using a gradient-boosted treatment classifier fitted on ``train_df``.

    If treatment is properly randomized, the classifier's ROC AUC on held-out data is close to 0.5.
    """
    if train_df.isEmpty():
        return df.withColumn("propensity", F.lit(UNINFORMED_PROPENSITY))
    model = _fit_boosted(train_df, settings.roles.treatment, settings, weight=None)
    return predict(model, df, settings.roles.features, "propensity")


def with_logistic_propensity(
    train_df: DataFrame, df: DataFrame, roles: Roles = Roles()
) -> tuple[DataFrame, bool]:
    """Fit a logistic regression on ``train_df`` and return ``df`` with ``propensity``, plus a convergence flag."""
    if train_df.isEmpty():
        return df.withColumn("propensity", F.lit(UNINFORMED_PROPENSITY)), False
    model = fit_logistic(train_df, roles.features, roles.treatment)
    return predict(model, df, roles.features, "propensity"), has_converged(model)


def with_strategy_scores(
    train_df: DataFrame, df: DataFrame, settings: Settings = Settings()
) -> DataFrame:
    """Add a ranking score for each targeting strategy: ``cate``, ``p_response`` and the random baseline ``lottery``."""
    roles = settings.roles
    prepared_df = prepare_training_set(train_df, roles)
    fit_tasks = {
        "effect": partial(CausalForest(settings).fit_stored, prepared_df),
        "response": partial(
            fit_boosted_classifier, prepared_df, roles.features, roles.outcome, settings
        ),
    }
    models = run_in_parallel(train_df.sparkSession, fit_tasks)
    df = models["effect"].transform(df).withColumnRenamed("tau_hat", "cate")
    df = predict(models["response"], df, roles.features, "p_response")
    return df.withColumn(
        "lottery", random_uniform(roles.unit_id, settings.seed, "lottery")
    )
