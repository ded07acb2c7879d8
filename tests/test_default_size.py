"""Tests for the boosted response model and the causal forest with default settings on the sample tables."""

from __future__ import annotations

import pandas as pd
import pytest

from tests.helpers import top_quintile_uplift_gap, reference_roc_auc, uplift, usable


@pytest.fixture(scope="module")
def results(sample_data, start_query):
    return {
        name: start_query(name, str(sample_data / "sf0.01"))
        for name in ("response_model", "causal_forest")
    }


@pytest.fixture(scope="module")
def train(sample_data):
    return usable(
        pd.read_parquet(sample_data / "sf0.01" / "trial_units.parquet"), "train"
    )


def test_response_model_ranking_and_calibration(results, train):
    scored = results["response_model"].result().to_pandas()
    assert reference_roc_auc(scored["p_response"], scored["visit"]) > 0.75
    assert scored["p_response"].mean() == pytest.approx(
        train["visit"].mean(), abs=0.015
    )


def test_causal_forest_ranking_and_calibration(results, train):
    scored = results["causal_forest"].result().to_pandas()
    assert top_quintile_uplift_gap(scored) > 0.05
    assert scored["tau_hat"].mean() == pytest.approx(uplift(train), abs=0.015)
