"""Approximate results stay within their error bounds, measured against exact computation on the same rows."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from liftline.operators import sketches
from liftline.operators.density import density_curves
from liftline.operators.frontier import score_cutoffs
from liftline.operators.sketches import sketch_quantiles
from liftline.queries import evaluation, exploration
from liftline.runtime import literal_table
from tests.helpers import gain


def _finite_values(values):
    return values[np.isfinite(values)].to_numpy()


def _assert_within_rank_error(values, quantiles, probs):
    values, tolerance = np.sort(values), 0.001 * len(values) + 1
    assert np.isin(quantiles, values).all()
    assert (np.diff(quantiles) >= 0).all()
    assert (
        np.searchsorted(values, quantiles, "left") <= probs * len(values) + tolerance
    ).all()
    assert (
        np.searchsorted(values, quantiles, "right") >= probs * len(values) - tolerance
    ).all()


def _assert_density_close(curve, values, n_points, margin):
    curve = curve.sort_values("point_no")
    bandwidth = values.std(ddof=1) * len(values) ** -0.2
    x = np.linspace(
        values.min() - margin * bandwidth, values.max() + margin * bandwidth, n_points
    )
    exact = np.exp(-(((x[:, None] - values) / bandwidth) ** 2) / 2).mean(axis=1) / (
        bandwidth * math.sqrt(2 * math.pi)
    )
    assert set(curve["n"]) == {len(values)}
    np.testing.assert_allclose(curve["bandwidth"], bandwidth)
    np.testing.assert_allclose(curve["x"], x, atol=1e-9)
    np.testing.assert_allclose(curve["density"], exact, atol=0.003 * exact.max())


def test_sketches_merged_across_partitions_stay_within_rank_error(spark):
    n, probs = 400_000, np.linspace(0, 1, 41)
    df = spark.range(n, numPartitions=200).select(F.tan("id").alias("value"))
    sketch = sketch_quantiles(df, "value", (), probs, 0.001).first()
    assert sketch["n"] == n
    _assert_within_rank_error(df.toPandas()["value"], sketch["quantiles"], probs)


@pytest.mark.parametrize("bundle_size", [1, 5])
def test_skewed_sketch_bundles_stay_within_rank_error(spark, monkeypatch, bundle_size):
    monkeypatch.setattr(sketches, "SKETCHES_PER_BUNDLE", bundle_size)
    skewed_df = spark.range(400_000, numPartitions=20).where(
        "id % shiftleft(1, int(id / 25000)) = 0"
    )
    df = skewed_df.selectExpr("id % 3 = 0 AS side", "double(id) AS value")
    probs = np.linspace(0, 1, 201)
    actual = {
        sketch["side"]: sketch
        for sketch in sketch_quantiles(df, "value", ["side"], probs, 0.001).collect()
    }
    for side, values in df.toPandas().groupby("side")["value"]:
        assert (actual[side]["n"], actual[side]["lowest"]) == (
            len(values),
            values.min(),
        )
        _assert_within_rank_error(values, actual[side]["quantiles"], probs)


def test_feature_percentiles(spark, folder, frames):
    units = frames["trial_units"]
    actual = exploration.approx_feature_quantiles(spark, folder).toPandas()
    assert len(actual) == 12 * 2 * 99
    for (feature, arm), group in actual.sort_values("percent").groupby(
        ["feature", "treatment"]
    ):
        values = _finite_values(units.loc[units["treatment"] == arm, feature])
        assert set(group["n"]) == {len(values)}
        _assert_within_rank_error(values, group["value"], group["percent"] / 100)


def test_qini_curves_at_approximate_cutoffs(spark, folder, frames):
    actual = evaluation.approx_qini_curve(spark, folder).toPandas()
    joined = (
        frames["uplift_scores"]
        .drop_duplicates()
        .merge(frames["trial_units"], on="unit_id")
    )
    joined = joined[
        np.isfinite(joined["tau_hat"])
        & joined[["treatment", "visit"]].isin([0, 1]).all(axis=1)
    ]
    for model, units in joined.groupby("model"):
        curve = actual[actual["model"] == model].sort_values("k")
        assert list(curve["k"]) == list(range(1, 101))
        assert curve["cutoff"].iloc[-1] == units["tau_hat"].min()
        _assert_within_rank_error(-units["tau_hat"], -curve["cutoff"], curve["k"] / 100)
        for point in curve.itertuples():
            covered = units[units["tau_hat"] >= point.cutoff]
            assert (point.n, point.n_covered, point.proportion) == (
                len(units),
                len(covered),
                len(covered) / len(units),
            )
            assert point.gain == pytest.approx(
                gain(covered["treatment"], covered["visit"])
            )


def test_score_cutoffs_without_candidates(tables):
    cutoffs_df = score_cutoffs(
        tables.read("prospect_scores").limit(0), tables.read("budget_scenarios")
    )
    assert (
        cutoffs_df.select("n", "cutoff", "n_contacted", "uplift").collect()
        == [(0, None, 0, 0.0)] * 7
    )


def test_feature_densities(spark, folder, frames):
    units = frames["trial_units"]
    curves = exploration.feature_density(spark, folder).toPandas()
    assert len(curves) == 12 * 2 * 100
    for (feature, arm), curve in curves.groupby(["feature", "treatment"]):
        _assert_density_close(
            curve,
            _finite_values(units.loc[units["treatment"] == arm, feature]),
            100,
            margin=2,
        )


def test_propensity_densities(spark, folder, frames):
    units = frames["base_predictions"].merge(frames["trial_units"], on="unit_id")
    curves = exploration.propensity_density(spark, folder).toPandas()
    for arm in (0, 1):
        values = _finite_values(units.loc[units["treatment"] == arm, "p_treated"])
        _assert_density_close(curves[curves["treatment"] == arm], values, 200, margin=3)


def test_density_preserves_outlier_peak_and_skips_constant_groups(spark):
    spike = np.array([*[1.0] * 5000, 1.001, 1e6])
    rows = [
        *(("spike", value) for value in spike),
        *[("constant", 0.1)] * 3,
        ("single", 2.0),
        ("none", None),
    ]
    curves = density_curves(
        literal_table(spark, rows, "shape string, x double"), "x", ["shape"], 100, 2
    ).toPandas()
    assert set(curves["shape"]) == {"spike"}
    _assert_density_close(curves, spike, 100, margin=2)
