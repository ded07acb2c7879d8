"""Test model-fitting queries for holdout accuracy and output column invariants.

By default the tests fit small models on synthetic tables. ``pytest -m full_size`` runs the same checks with the default
settings on the sample tables. In both datasets, the treatment effect is concentrated where f9 exceeds 20.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pytest

from liftline import Settings
from tests.helpers import (
    FEATURES,
    FAST_SETTINGS,
    top_quintile_uplift_gap,
    qini_area,
    reference_roc_auc,
    uplift,
    usable,
)
from tests.made_up import RESPONSIVE_ABOVE

MODELS = ["causal_forest", "s_learner", "t_learner", "x_learner"]


@dataclass
class ModelTestCase:
    folder: str
    settings: Settings

    @cached_property
    def _units(self):
        return pd.read_parquet(f"{self.folder}/trial_units.parquet")

    @cached_property
    def prospects(self):
        prospects = pd.read_parquet(f"{self.folder}/prospects.parquet").drop_duplicates(
            "prospect_id"
        )
        return prospects.assign(
            scorable=np.isfinite(prospects[FEATURES]).all(axis=1)
        ).set_index("prospect_id")

    def units(self, *cohorts):
        return usable(self._units, *cohorts)

    def weight(self, outcome):
        return 1 / self.units("train")[outcome].mean() - 1


@pytest.fixture(
    scope="module",
    params=["small", pytest.param("default", marks=pytest.mark.full_size)],
)
def case(request, folder):
    if request.param == "small":
        return ModelTestCase(folder, FAST_SETTINGS)
    return ModelTestCase(
        str(request.getfixturevalue("sample_data") / "sf0.01"), Settings()
    )


@pytest.fixture(scope="module")
def results(request, case, start_query):
    test_names = dict.fromkeys(
        item.originalname
        for item in request.session.items
        if item.module is request.module
    )
    return {
        name: start_query(name.removeprefix("test_"), case.folder, case.settings)
        for name in test_names
    }


@pytest.fixture
def result(request, results):
    """Return the output of the query matching the test name as a pandas DataFrame."""
    return results[request.node.originalname].result().to_pandas()


def _assert_same_units(result, units):
    columns = [
        name
        for name in ("unit_id", "treatment", "visit", "conversion")
        if name in result
    ]
    np.testing.assert_array_equal(
        result[columns].sort_values("unit_id"), units[columns].sort_values("unit_id")
    )


def _assert_ranks_held_out_units(result, case):
    _assert_same_units(result, case.units("val", "test"))
    assert np.isfinite(result["tau_hat"]).all()
    assert top_quintile_uplift_gap(result) > 0.05


def _assert_ranks_prospects_by_uplift(scores, case):
    prospects = case.prospects[case.prospects["scorable"]]
    assert sorted(scores["prospect_id"]) == sorted(prospects.index)
    assert np.isfinite(scores["tau_hat"]).all()
    means = scores.groupby(
        scores["prospect_id"].map(prospects["f9"] > RESPONSIVE_ABOVE)
    )["tau_hat"].mean()
    assert means[True] - means[False] > 0.05


def _assert_difference_of_probabilities(result):
    assert result[["p1", "p0"]].stack().between(0, 1).all()
    np.testing.assert_allclose(result["tau_hat"], result["p1"] - result["p0"])


def _compute_qini_area(scored, score_col="tau_hat"):
    ranked = scored.sort_values([score_col, "unit_id"], ascending=[False, True])
    return qini_area(ranked["treatment"].to_numpy(), ranked["visit"].to_numpy(), 100)


def test_t_learner(result, case):
    _assert_ranks_held_out_units(result, case)
    _assert_difference_of_probabilities(result)


def test_s_learner(result, case):
    _assert_ranks_held_out_units(result, case)
    _assert_difference_of_probabilities(result)


def test_x_learner(result, case):
    _assert_ranks_held_out_units(result, case)
    weight = result["propensity"]
    np.testing.assert_allclose(
        result["tau_hat"],
        weight * result["tau_control"] + (1 - weight) * result["tau_treated"],
    )
    assert result["tau_hat"].mean() == pytest.approx(
        uplift(case.units("train")), abs=0.015
    )


def test_causal_forest(result, case):
    _assert_ranks_held_out_units(result, case)
    assert result["tau_hat"].mean() == pytest.approx(
        uplift(case.units("train")), abs=0.015
    )


def test_forest_effect_intervals(result, case):
    _assert_ranks_held_out_units(result, case)
    assert (result["std_error"] > 0).all()
    np.testing.assert_allclose(
        result["ci_high"] - result["ci_low"], 2 * 1.96 * result["std_error"], rtol=1e-4
    )
    ci_above_zero = result["surely_positive"]
    assert (ci_above_zero == (result["ci_low"] > 0)).all()
    assert uplift(result[ci_above_zero]) > uplift(result[~ci_above_zero]) + 0.05


def test_conversion_uplift(result, case):
    _assert_same_units(result, case.units("val", "test"))
    np.testing.assert_allclose(result["class_weight"], case.weight("conversion"))
    assert top_quintile_uplift_gap(result, "conversion") > 0


def test_cross_validated_uplift(result, case):
    _assert_same_units(result, case.units())
    fold_sizes = pd.crosstab([result["treatment"], result["visit"]], result["fold"])
    assert list(fold_sizes.columns) == [0, 1, 2, 3, 4]
    assert (fold_sizes.max(axis=1) - fold_sizes.min(axis=1)).max() <= 1
    assert top_quintile_uplift_gap(result) > 0.05


def test_response_model(result, case):
    _assert_same_units(result, case.units("val", "test"))
    assert reference_roc_auc(result["p_response"], result["visit"]) > 0.75
    assert result["p_response"].mean() == pytest.approx(
        case.units("train")["visit"].mean(), abs=0.015
    )


def test_positivity_check(result, case):
    _assert_same_units(result, case.units("test"))
    np.testing.assert_allclose(
        result["auc"], reference_roc_auc(result["propensity"], result["treatment"])
    )
    assert result["auc"].between(0.45, 0.55).all()
    assert result["propensity"].nunique() > 1
    assert result["propensity"].mean() == pytest.approx(
        case.units("train", "val")["treatment"].mean(), abs=0.01
    )


def test_crossfit_residuals(result, case):
    _assert_same_units(result, case.units("train"))
    for label in ("visit", "treatment"):
        np.testing.assert_allclose(
            result[f"{label}_residual"], result[label] - result[f"{label}_hat"]
        )
        assert abs(result[f"{label}_residual"].mean()) < 0.01
    assert reference_roc_auc(result["visit_hat"], result["visit"]) > 0.75
    # Check for leakage: a forest trained on these units would separate treatment from control.
    assert 0.46 < reference_roc_auc(result["treatment_hat"], result["treatment"]) < 0.54


def test_strategy_scores(result, case):
    _assert_ranks_held_out_units(result, case)
    assert reference_roc_auc(result["p_response"], result["visit"]) > 0.75
    np.testing.assert_allclose(
        np.sort(result["random_score"]), np.linspace(0, 1, len(result)), atol=0.03
    )
    assert abs(result["random_score"].corr(result["tau_hat"])) < 0.05


def test_class_weight_inflation(result, case):
    train = case.units("train")
    report = result.set_index(["treatment", "weighted"])
    rates = train.groupby("treatment")["visit"].mean()
    for arm, sign in ((0, -1), (1, 1)):
        unweighted = report.loc[arm, False]
        weighted = report.loc[arm, True]
        assert (unweighted["class_weight"], weighted["class_weight"]) == pytest.approx(
            (1, case.weight("visit"))
        )
        assert unweighted["visit_rate"] == pytest.approx(rates[arm])
        assert unweighted["mean_prediction"] == pytest.approx(rates[arm], abs=0.02)
        assert weighted["mean_prediction"] > 2 * unweighted["mean_prediction"]
        assert weighted["mean_imputed"] == pytest.approx(
            sign * (weighted["mean_prediction"] - rates[1 - arm])
        )


def test_boosting_round_curve(result, case):
    curve = result.sort_values("n_rounds")
    rate = case.units("val")["visit"].mean()
    first, last = curve.iloc[0], curve.iloc[-1]
    assert list(curve["n_rounds"]) == list(range(1, case.settings.boosting.rounds + 1))
    np.testing.assert_allclose(curve["val_visit_rate"], rate)
    assert 0 < last["train_loss"] < first["train_loss"]
    assert last["val_loss"] < -0.9 * (
        rate * np.log(rate) + (1 - rate) * np.log(1 - rate)
    )
    assert last["val_mean_prediction"] == pytest.approx(
        case.units("train")["visit"].mean(), abs=0.02
    )


def test_forest_leaf_size_sweep(result, case):
    sweep = result.set_index("min_leaf_size").sort_index()
    train = case.units("train")
    tau_range = sweep["max_tau"] - sweep["min_tau"]
    assert tau_range[50] > tau_range[450] > 0
    assert set(sweep["n_val"]) == {len(case.units("val"))}
    assert (sweep["auuc"] > 0).all()
    np.testing.assert_allclose(
        sweep["expected_positives"], sweep.index * train["visit"].mean()
    )
    np.testing.assert_allclose(sweep["mean_tau"], uplift(train), atol=0.02)


def test_uplift_feature_importance(result):
    assert len(result) == len(MODELS) * len(FEATURES)
    np.testing.assert_allclose(result.groupby("model")["importance"].sum(), 1)
    top_features = result[result["importance_rank"] == 1].set_index("model")["feature"]
    assert top_features["x_learner"] == top_features["causal_forest"] == "f9"


def test_explore_experiment(result, case):
    units = case.units().sort_values("unit_id")
    summary = result.set_index("feature").loc[FEATURES]
    np.testing.assert_allclose(
        summary[["mean_control", "mean_treated"]].T,
        units.groupby("treatment")[FEATURES].mean(),
    )
    assert list(summary["n_correlated"]) == list(
        (units[FEATURES].corr().abs() >= 0.5).sum() - 1
    )
    assert summary["positivity_auc"].between(0.45, 0.55).all()
    for feature in FEATURES:
        quartiles = units.groupby(
            pd.qcut(units[feature].rank(method="first"), 4, labels=False)
        )
        for outcome in ("visit", "conversion"):
            peak_quartile = (
                np.argmax([uplift(group, outcome) for _, group in quartiles]) + 1
            )
            assert summary.loc[feature, f"peak_{outcome}_quartile"] == peak_quartile


def test_train_uplift_models(result, case):
    report = result.set_index("model").loc[MODELS]
    train = case.units("train")
    val = case.units("val")
    assert (set(report["n_train"]), set(report["n_val"])) == ({len(train)}, {len(val)})
    assert (report["mean_tau"] > 0).all()
    np.testing.assert_allclose(
        report["class_weight"], [1, case.weight("visit"), case.weight("visit"), 1]
    )
    np.testing.assert_allclose(report["empirical_ate"], uplift(val))
    np.testing.assert_allclose(
        report["mean_tau"][["x_learner", "causal_forest"]], uplift(train), atol=0.02
    )


def test_evaluate_saved_models(result, case):
    n = len(case.units("test"))
    assert result.groupby("model").size().to_dict() == dict.fromkeys(MODELS, 101)
    np.testing.assert_allclose(result["proportion"], result["k"] * (n // 100) / n)
    leaderboard = result[result["k"] == 0].sort_values("model_rank")
    assert list(leaderboard["model_rank"]) == [1, 2, 3, 4]
    assert leaderboard["auuc"].is_monotonic_decreasing
    assert (leaderboard["auuc"] > 0.003 * n).all()


def test_custom_learner_evaluation(result, case):
    assert sorted(result["model"]) == ["causal_forest", "transformed_outcome"]
    assert (result["auuc"] > 0.003 * len(case.units("test"))).all()
    assert (
        result["observed_uplift"] / result["n_selected"] > 2 * result["empirical_ate"]
    ).all()


def test_plan_targeting_budget(result, case):
    assert len(result) == 3 * 3 * 2
    np.testing.assert_array_equal(
        result["n_selected"], result["n_targeted"].clip(upper=len(case.units("test")))
    )
    np.testing.assert_allclose(
        result["roi"] + 1,
        result["uplift"] * result["value_per_outcome"] / result["total_cost"],
    )
    gains = result.pivot_table("uplift", "budget", "strategy")
    np.testing.assert_allclose(gains["cate"], gains.max(axis=1))
    assert gains["cate"][100] > 2 * gains["random"][100]


def test_score_with_saved_models(result, case):
    np.testing.assert_allclose(
        result["tau_hat"], result["tau_before_save"], rtol=0, atol=1e-12
    )
    for model in MODELS:
        _assert_ranks_prospects_by_uplift(result[result["model"] == model], case)


def test_run_uplift_study(result, case):
    _assert_ranks_prospects_by_uplift(result, case)
    ranked = result.sort_values(["tau_hat", "prospect_id"], ascending=[False, True])
    assert list(ranked["list_rank"]) == list(range(1, len(ranked) + 1))
    assert (ranked["targeted"] == (ranked["list_rank"] <= 55_555)).all()
    [selected_model] = set(ranked["model"])
    assert selected_model in MODELS


def test_stream_score_prospects(result, case):
    assert sorted(result["prospect_id"]) == sorted(case.prospects.index)
    _assert_ranks_prospects_by_uplift(result[result["scored"]], case)
    assert result.loc[~result["scored"], "tau_hat"].isna().all()
    expected_gain = result["tau_hat"] * result["outcome_value"]
    assert (
        result["contact"] == (np.isfinite(expected_gain) & (expected_gain > 0.18))
    ).all()


def test_named_learner_study(result, case):
    scored = result.merge(case.units()[["unit_id", "treatment", "visit"]])
    for (_, cohort), group in scored.groupby(["model", "cohort"]):
        _assert_same_units(group, case.units(cohort))
        np.testing.assert_allclose(group["auuc"], _compute_qini_area(group))
        assert cohort == "val" or _compute_qini_area(group) > 0.003 * len(group)
    pivoted = result.pivot(index="unit_id", columns="model", values=["tau_hat", "mu0"])
    assert len(pivoted["tau_hat"].T.drop_duplicates()) == 4
    np.testing.assert_allclose(
        pivoted["mu0", "x_default"], pivoted["mu0", "x_smooth"], equal_nan=False
    )
    assert pivoted["mu0"][["forest_50", "forest_450"]].isna().all(axis=None)
    assert set(result.query("chosen")["model"]) == set(
        result.query("cohort == 'val' and model_rank == 1")["model"]
    )


def test_planted_effect_recovery(result):
    assert sorted(set(result["model"])) == MODELS
    for _, group in result.groupby("model"):
        np.testing.assert_allclose(
            group["rmse"],
            np.sqrt(np.mean((group["tau_hat"] - group["true_effect"]) ** 2)),
        )
    assert result["rmse"].between(0, 0.12, "neither").all()
    forest = result.query("model == 'causal_forest'")
    assert [
        uplift(group) for _, group in forest.groupby("true_effect")
    ] == pytest.approx([0, 0.5], abs=0.05)
    covered = forest["true_effect"].between(forest["ci_low"], forest["ci_high"])
    np.testing.assert_allclose(forest["coverage"], covered.mean())
    assert covered.mean() > 0.8
    assert (
        result.drop(forest.index)[["ci_low", "ci_high", "coverage"]]
        .isna()
        .all(axis=None)
    )


def test_grow_honest_forest(result, case):
    nodes = result.set_index(["tree_no", "node_no"])
    train = case.units("train")
    forest = case.settings.forest
    stack = [(tree_no, 1, train) for tree_no in range(forest.trees)]
    leaves = []
    while stack:
        tree_no, node_no, units = stack.pop()
        node = nodes.loc[tree_no, node_no]
        assert node["n_units"] == len(units)
        assert min(node["n_split"], node["n_estimate"]) >= forest.min_leaf_size
        if node["feature"] is None:
            leaves.append((node["effect"], uplift(units)))
        else:
            left_mask = units[node["feature"]] <= node["threshold"]
            stack += [
                (tree_no, 2 * node_no, units[left_mask]),
                (tree_no, 2 * node_no + 1, units[~left_mask]),
            ]
    roots = result.query("node_no == 1")
    assert len(result) == 2 * len(leaves) - forest.trees
    assert roots["feature"].count() == roots["effect"].nunique() == forest.trees
    np.testing.assert_allclose(
        roots[["n_split", "n_estimate"]] / len(train), 0.225, atol=0.02
    )
    assert np.corrcoef(np.transpose(leaves))[0, 1] > 0.6


def test_retrain_and_promote(result):
    first = result.iloc[0]
    assert [first["auuc_old"], first["auuc_new"]] == pytest.approx(
        [_compute_qini_area(result, "tau_old"), _compute_qini_area(result, "tau_new")]
    )
    assert (result["promoted"] == (first["auuc_new"] > first["auuc_old"])).all()
    assert (
        result["tau_serving"] == result["tau_new" if first["promoted"] else "tau_old"]
    ).all()
    assert (result["tau_old"] != result["tau_new"]).any()


def test_discover_subpopulations(result, case):
    _assert_same_units(result, case.units())
    units = result.merge(case.units())
    points = units[["f0", "f2", "f6", "f8"]].transform(
        lambda values: (values - values.mean()) / values.std(ddof=0)
    )
    centroids = points.groupby(units["subpopulation"]).mean().to_numpy()
    distances = ((points.to_numpy()[:, None] - centroids) ** 2).sum(axis=2)
    np.testing.assert_allclose(
        units["squared_distance"],
        distances[units.index, units["subpopulation"] - 1],
        atol=1e-9,
    )
    assert (distances.argmin(axis=1) + 1 == units["subpopulation"]).mean() >= 0.99
    assert units["squared_distance"].mean() < 1.8
    clusters = units.groupby("subpopulation")
    assert list(clusters.size()) == sorted(clusters["n_members"].first(), reverse=True)
    np.testing.assert_allclose(
        clusters["visit_uplift"].first(), [uplift(cluster) for _, cluster in clusters]
    )
    assert len(clusters) == 6
