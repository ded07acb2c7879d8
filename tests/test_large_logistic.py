"""Tests for logistic regression on the large-table code path, compared with Spark ML."""

from __future__ import annotations

from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from liftline.models import components
from liftline.models.components import fit_logistic, has_converged, predict
from tests.helpers import assert_same_rows

FEATURE_COLUMNS = ("a", "b", "c", "d")


@pytest.fixture(scope="module")
def expected(coarse_rows):
    return predict(
        fit_logistic(coarse_rows, FEATURE_COLUMNS, "visit"),
        coarse_rows,
        FEATURE_COLUMNS,
        "p",
    ).toArrow()


def test_saved_model_matches_spark_ml_without_assembling_training_vectors(
    coarse_rows, expected, count_as_large, monkeypatch, tmp_path
):
    count_as_large()
    monkeypatch.setattr(components, "examples", Mock(side_effect=AssertionError))
    model = fit_logistic(coarse_rows, FEATURE_COLUMNS, "visit")
    model.save(str(tmp_path / "model"))
    assert has_converged(model)
    assert_same_rows(
        predict(
            type(model).load(str(tmp_path / "model")), coarse_rows, FEATURE_COLUMNS, "p"
        ),
        expected,
    )


def test_shifted_collinear_and_constant_features_preserve_predictions(
    coarse_rows, expected, count_as_large
):
    count_as_large()
    inputs = [
        F.col("a") + 10_000,
        *FEATURE_COLUMNS[1:],
        F.col("b") - F.col("c"),
        F.lit(3),
    ]
    model = fit_logistic(coarse_rows, inputs, "visit")
    assert has_converged(model)
    assert_same_rows(predict(model, coarse_rows, inputs, "p"), expected)


def test_fit_does_not_converge_under_perfect_separation(coarse_rows, count_as_large):
    count_as_large()
    df = coarse_rows.withColumn("high", (F.col("a") > 1).cast("int"))
    model = fit_logistic(df, FEATURE_COLUMNS, "high")
    assert not has_converged(model)
    assert (
        predict(model, df, FEATURE_COLUMNS, "p")
        .where(F.abs(F.col("p") - F.col("high")) > 1e-6)
        .isEmpty()
    )


def test_null_feature_is_rejected(coarse_rows, count_as_large):
    count_as_large()
    with pytest.raises(Exception, match="Features must be finite"):
        fit_logistic(coarse_rows, [F.when(F.col("unit_id") != 77, F.col("a"))], "visit")
