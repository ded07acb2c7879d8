"""Test score recalibration and learned contact rules against brute-force reference implementations."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from liftline import Roles
from liftline.operators.contact_rules import apply_contact_rules, learn_contact_rules
from liftline.operators.recalibration import apply_calibration_maps
from liftline.queries.evaluation import recalibrate_scores
from liftline.runtime import literal_table
from tests.helpers import usable


def _pool_adjacent_violators(sums, counts):
    blocks = []
    for block in zip(sums, counts, np.ones(len(sums)), strict=True):
        while blocks and blocks[-1][0] / blocks[-1][1] > block[0] / block[1]:
            block = np.add(blocks.pop(), block)
        blocks.append(block)
    return np.concatenate(
        [np.full(int(width), total / n) for total, n, width in blocks]
    )


def test_recalibration_matches_isotonic_regression_of_observed_effects(
    spark, folder, frames
):
    flags = frames["trial_units"][["unit_id", "treatment", "visit"]].query(
        "treatment in (0, 1) and visit in (0, 1)"
    )
    result = recalibrate_scores(spark, folder).toPandas().merge(flags, how="left")
    assert (
        len(result)
        == np.isfinite(frames["uplift_scores"].drop_duplicates()["tau_hat"]).sum()
    )
    assert (result["in_fit"] == result["visit"].notna()).all()
    for _, scores in result.groupby("model"):
        train = scores[scores["in_fit"]]
        expected = math.nan
        if 0 < (p_treated := train["treatment"].mean()) < 1:
            effects = (
                train["visit"] / np.where(train["treatment"], p_treated, p_treated - 1)
            ).groupby(train["tau_hat"])
            step_indices = (
                np.searchsorted(effects.sum().index, scores["tau_hat"], "right") - 1
            )
            expected = _pool_adjacent_violators(effects.sum(), effects.size()).clip(
                -1, 1
            )[step_indices.clip(0)]
        np.testing.assert_allclose(scores["tau_calibrated"], expected, atol=1e-9)


def test_stored_calibration_map_applies_to_new_scores(spark):
    schema = "model string, starts array<double>, effects array<double>"
    maps = literal_table(spark, [("m", [0, 1, 2], [-0.1, 0.2, 0.3])], schema)
    cases = [
        ("m", -5, -0.1),
        ("m", 0.99, -0.1),
        ("m", 1, 0.2),
        ("m", 9, 0.3),
        ("m", math.nan, None),
        ("new", 1, None),
    ]
    scores = literal_table(
        spark, cases, "model string, tau_hat double, expected double"
    )
    assert [
        row["tau_calibrated"] == row["expected"]
        for row in apply_calibration_maps(scores, maps).collect()
    ] == [True] * 6


def test_learned_rule_maximizes_profit_among_depth_two_trees(tables, frames):
    roles = Roles(features=("f0", "f3", "f9"), skewed=())
    train = usable(frames["trial_units"], "train")
    rules = learn_contact_rules(
        tables.usable_units("train"), tables.usable_units("val"), 0.18, [1, 5], roles
    )
    ranks = -(-np.arange(1, 20) * len(train) // 20) - 1
    p_treated = train["treatment"].mean()
    masks = np.array(
        [
            train[name] <= threshold
            for name in roles.features
            for threshold in np.sort(train[name])[ranks]
        ]
    )
    for value, leaves in rules.toPandas().groupby("value_per_outcome"):
        profit = (
            value
            * train["visit"]
            * (train["treatment"] - p_treated)
            / (p_treated * (1 - p_treated))
            - 0.18
        ).to_numpy()
        branch_profits = [mask * profit for mask in (masks, ~masks)]
        max_profit = sum(
            ((branch @ masks.T).clip(0) + (branch @ ~masks.T).clip(0)).max(axis=1)
            for branch in branch_profits
        ).max()
        np.testing.assert_allclose(leaves["rule_profit"], [max_profit] * 4)
        assert leaves["n_train"].sum() == len(train)

    contacted = apply_contact_rules(tables.usable_units("val"), rules).where("contact")
    assert (
        contacted.count() == rules.where("contact").agg(F.sum("n_holdout")).first()[0]
    )


@pytest.mark.parametrize("condition", ["treatment = 1", "false"])
def test_returns_no_rules_when_either_arm_is_missing(tables, condition):
    assert learn_contact_rules(
        tables.usable_units().where(condition), tables.usable_units(), 0.18, [1]
    ).isEmpty()
