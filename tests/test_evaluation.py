from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from liftline.operators import scores
from liftline.queries import evaluation
from tests.helpers import qini_area


@pytest.fixture(scope="module")
def units():
    """Simulate a trial where treated units visit with probability ``true_effect`` and control units never visit."""
    rng, n = np.random.default_rng(3), 6007
    true_effect = rng.random(n)
    treatment = rng.integers(0, 2, n)
    visit = treatment * (rng.random(n) < true_effect)
    return pd.DataFrame(
        {
            "unit_id": range(n),
            "truth": true_effect,
            "treatment": treatment,
            "visit": visit,
        }
    )


@pytest.fixture(scope="module")
def scored(spark, units):
    noise = np.random.default_rng(4).random(len(units))
    models = {
        "true": units["truth"],
        "inflated": 4 * units["truth"],
        "backwards": -units["truth"],
        "noise": noise,
    }
    return spark.createDataFrame(
        pd.concat(units.assign(model=name, tau_hat=tau) for name, tau in models.items())
    )


def test_calibration_slope_is_inverse_of_score_scale(scored):
    slopes = scores.calibration_slopes(scored).toPandas().set_index("model")
    errors = slopes["slope"] - pd.Series(
        {"true": 1, "inflated": 0.25, "backwards": -1, "noise": 0}
    )
    assert (errors.abs() < 3 * slopes["slope_std_error"][errors.index]).all()
    assert (slopes["slope_std_error"] < 0.05).all()


def test_bootstrap_intervals_match_unit_level_resampling(spark, folder, frames):
    intervals = (
        evaluation.bootstrap_auuc_interval(spark, folder).toPandas().set_index("model")
    )
    assert set(intervals.index) == {"sharp", "Sharp", "constant"}

    joined = (
        frames["uplift_scores"]
        .drop_duplicates()
        .merge(frames["trial_units"], on="unit_id")
    )
    joined = joined[joined[["treatment", "visit"]].isin([0, 1]).all(axis=1)]
    rng = np.random.default_rng(5)
    for model, actual in intervals.iterrows():
        ranked = joined[joined["model"] == model].sort_values(
            ["tau_hat", "unit_id"], ascending=[False, True]
        )
        treatment, visit, n = (
            ranked["treatment"].to_numpy(),
            ranked["visit"].to_numpy(),
            len(ranked),
        )
        resamples = np.sort(rng.integers(0, n, (500, n)))
        areas = [
            qini_area(treatment[indices], visit[indices], 100) for indices in resamples
        ]
        assert (actual["n"], actual["auuc"]) == (
            n,
            pytest.approx(qini_area(treatment, visit, 100)),
        )
        assert actual["std_error"] == pytest.approx(np.std(areas), rel=0.15)
        bounds = np.quantile(areas, [0.025, 0.975])
        assert [actual["ci_low"], actual["ci_high"]] == pytest.approx(
            bounds, abs=np.std(areas) / 2
        )
