from __future__ import annotations

import math
import time
from dataclasses import replace
from functools import partial
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from liftline import Settings
from liftline.models import predictors
from liftline.models.components import BoostedClassifier, as_vector, fit_trees, predict
from liftline.models.diagnostics import learning_curve
from liftline.queries.modelling import causal_forest, propensity_logistic, s_learner
from liftline.runtime import run_in_parallel
from tests.helpers import FEATURES, FAST_SETTINGS, usable
from tests.made_up import RESPONSIVE_ABOVE


@pytest.fixture(scope="module")
def train(tables):
    return tables.usable_units("train")


@pytest.fixture(scope="module")
def held_out(tables):
    return tables.usable_units("val")


@pytest.fixture(scope="module")
def response_model(train):
    return predictors.fit_response_model(train, FAST_SETTINGS)


def _mean_effects(model, units_df):
    """Return the mean estimated treatment effect for responsive and non-responsive units."""
    means = dict(
        model.transform(units_df)
        .groupBy(F.col("f9") > RESPONSIVE_ABOVE)
        .avg("tau_hat")
        .collect()
    )
    return means[True], means[False]


def test_positive_class_weight_inflates_response_predictions(train, held_out):
    scored_df = predict(
        predictors.fit_response_model(train, FAST_SETTINGS, positive_weight=20),
        held_out,
        FEATURES,
        "p",
    )
    predicted, observed = scored_df.agg(F.avg("p"), F.avg("visit")).first()
    assert predicted > 2 * observed


def test_response_model_transform_is_calibrated_before_and_after_reload(
    train, response_model, tmp_path
):
    response_model.save(str(tmp_path / "model"))
    for model in (response_model, BoostedClassifier.load(str(tmp_path / "model"))):
        scored_df = predict(
            model,
            model.transform(train.withColumn("features", as_vector(FEATURES))),
            FEATURES,
            "p",
        )
        preds = scored_df.select(
            "p", "visit", vector_to_array("probability")[1].alias("own")
        ).toPandas()
        np.testing.assert_allclose(preds["own"], preds["p"])
        assert preds["own"].mean() == pytest.approx(preds["visit"].mean(), rel=1e-6)


@pytest.mark.parametrize("n_rounds", [1, 10, FAST_SETTINGS.boosting.rounds])
def test_learning_curve_matches_model_trained_for_n_rounds(
    train, held_out, response_model, n_rounds
):
    point = (
        learning_curve(response_model, train, held_out)
        .where(F.col("n_rounds") == n_rounds)
        .first()
    )
    model = predictors.fit_response_model(
        train,
        replace(
            FAST_SETTINGS, boosting=replace(FAST_SETTINGS.boosting, rounds=n_rounds)
        ),
    )
    preds = (
        predict(model.trees, held_out, FEATURES, "p").select("p", "visit").toPandas()
    )
    assert point["val_mean_prediction"] == pytest.approx(preds["p"].mean())
    assert point["val_loss"] == pytest.approx(
        -np.log(preds["p"].where(preds["visit"] == 1, 1 - preds["p"])).mean()
    )


def test_fit_trees_respects_concurrency_limit(spark):
    active_fits, active_counts = set(), []

    def fit(fit_id):
        active_fits.add(fit_id)
        time.sleep(0.2)
        active_counts.append(len(active_fits))
        active_fits.remove(fit_id)

    throttled_fit = partial(
        fit_trees, SimpleNamespace(fit=fit), settings=Settings(concurrent_fits=2)
    )
    run_in_parallel(
        spark, {fit_id: partial(throttled_fit, fit_id) for fit_id in range(6)}
    )
    assert (len(active_counts), max(active_counts)) == (6, 2)


def test_logistic_propensity_matches_maximum_likelihood_fit(spark, folder, frames):
    units = usable(frames["trial_units"]).set_index("unit_id")
    actual = (
        propensity_logistic(spark, folder).toPandas().set_index("unit_id")["propensity"]
    )
    inputs = np.column_stack([np.ones(len(units)), units[FEATURES]])
    in_train = (units["cohort"] == "train").to_numpy()
    x = inputs[in_train]
    y = units["treatment"].to_numpy()[in_train]
    coefficients = np.zeros(inputs.shape[1])
    for _ in range(20):
        p = 1 / (1 + np.exp(-x @ coefficients))
        coefficients += np.linalg.solve(x.T * (p * (1 - p)) @ x, x.T @ (y - p))
    assert len(actual) == len(units)
    np.testing.assert_allclose(
        actual[units.index], 1 / (1 + np.exp(-inputs @ coefficients)), atol=1e-9
    )


def test_logistic_fit_reports_non_convergence_and_returns_valid_probabilities(train):
    separable_df = train.withColumn("treatment", (F.col("f0") > 0).cast("int"))
    scored_df, converged = predictors.with_logistic_propensity(
        separable_df, separable_df
    )
    assert not converged
    assert scored_df.toPandas()["propensity"].between(0, 1).all()


def test_logistic_fit_handles_constant_and_duplicate_features(train):
    degenerate_df = train.withColumns({"f1": F.lit(3.0), "f2": F.col("f0")})
    scored_df, _ = predictors.with_logistic_propensity(degenerate_df, degenerate_df)
    predicted, observed = scored_df.agg(F.avg("propensity"), F.avg("treatment")).first()
    assert predicted == pytest.approx(observed, abs=1e-4)
