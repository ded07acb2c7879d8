from __future__ import annotations

import tracemalloc

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.ml.regression import RandomForestRegressor

from liftline import Forest
from liftline.models import CausalForest, honest_leaves
from liftline.models.causal_forest import with_intervals
from liftline.models.components import examples, predict
from liftline.models.forest_audit import with_contributions
from liftline.models.honest_leaves import HonestForestModel, leaf_moments
from liftline.models.trees import SPLITS_SCHEMA, LeafRouter, export_trees
from liftline.queries.modelling import explain_prospect_scores
from tests.helpers import FEATURES, FAST_SETTINGS


def test_router_sends_threshold_ties_left_and_treats_unsplit_root_as_leaf():
    splits = pa.table([[7, 7], [1, 3], ["b", "a"], [1.0, 0.0]], schema=SPLITS_SCHEMA)
    router = LeafRouter(splits, ["a", "b"], tree_numbers=[2])
    actual = [
        [router.leaves[leaf] for leaf in tree]
        for tree in router.route(np.array([[9, 0, 9], [1.0, 2, 2]]))
    ]
    assert actual == [[(2, 1)] * 3, [(7, 2), (7, 6), (7, 7)]]


def test_exported_trees_match_spark_ml_predictions(spark, tables):
    units_df = tables.usable_units("val")
    ensemble = RandomForestRegressor(numTrees=3, maxDepth=6, seed=1).fit(
        examples(units_df, FEATURES, "visit")
    )
    splits, predictions = export_trees(spark, ensemble, FEATURES)
    scored = predict(ensemble, units_df, FEATURES, "prediction").toPandas()
    router = LeafRouter(splits, FEATURES)
    leaf_values = np.array([predictions[leaf] for leaf in router.leaves])
    tree_predictions = [
        leaf_values[leaves] for leaves in router.route(scored[FEATURES].to_numpy().T)
    ]
    np.testing.assert_allclose(np.mean(tree_predictions, axis=0), scored["prediction"])


def test_each_tree_group_estimates_leaves_on_its_own_half_sample(tables):
    train_df = tables.usable_units("train")
    forest = CausalForest(FAST_SETTINGS).fit(train_df)
    leaves = forest.parts["leaves"].to_pandas()
    half_sample_sizes = (
        leaves.groupby("tree_no")["n"]
        .sum()
        .unique()
        .reshape(FAST_SETTINGS.forest.halvings, 2)
    )
    assert set(half_sample_sizes.sum(axis=1)) == {train_df.count()}
    assert leaves["tree_no"].nunique() == FAST_SETTINGS.forest.trees
    assert leaves["leaf_no"].max() < 2 ** (FAST_SETTINGS.forest.depth + 1)
    with pytest.raises(ValueError, match="error_groups"):
        with_intervals(forest, train_df)


def test_leaf_effects_and_standard_errors_match_per_leaf_regression(spark):
    rng = np.random.default_rng(8)
    n = 30_000
    n_groups = 200
    x = rng.integers(0, 3, n)
    t = rng.integers(0, 2, n) - 0.5
    y = 0.2 * (x > 0) * t + rng.normal(0, 1 + 2 * (x > 0))
    units = pd.DataFrame(
        {
            "x": x,
            "treatment_residual": t,
            "outcome_residual": y,
            "group": np.arange(n) % n_groups,
        }
    )
    df = spark.createDataFrame(units)
    splits = pa.table([[0, 0], [1, 3], ["x", "x"], [0, 2]], schema=SPLITS_SCHEMA)
    leaves_df = leaf_moments(
        df, splits, ["x"], error_group=df["group"], n_error_groups=n_groups
    )
    forest = HonestForestModel(
        "one tree", ["x"], {"splits": splits, "leaves": leaves_df.toArrow()}
    )

    low, high, _, unseen = (
        forest.explain(spark.range(4).toDF("x")).orderBy("x").collect()
    )
    for actual, leaf_mask in ((low, x == 0), (high, x > 0)):
        effect = (t * y)[leaf_mask].sum() / (t * t)[leaf_mask].sum()
        std_error = (
            np.linalg.norm((t * (y - effect * t))[leaf_mask]) / (t * t)[leaf_mask].sum()
        )
        assert (actual["tau_hat"], actual["std_error"]) == (
            pytest.approx(effect),
            pytest.approx(std_error, rel=0.15),
        )
    assert (unseen["n_trees"], unseen["tau_hat"], unseen["std_error"]) == (
        0,
        None,
        None,
    )


def test_forest_config_exceeding_task_size_limit_is_rejected():
    assert Forest(error_groups=32)
    with pytest.raises(ValueError, match="6,291,456 rows"):
        Forest(error_groups=32, depth=12)


def test_contributions_are_attributed_to_split_features(spark):
    """Leaf effects of 0, 2 and 6 over 2, 1 and 1 units give an effect of 2 at the root and 4 at its right child."""
    splits = pa.table([[0, 0], [1, 3], ["a", "b"], [0.0, 0.0]], schema=SPLITS_SCHEMA)
    keys = {"tree_no": [0] * 3, "leaf_no": [2, 6, 7], "error_group": [0] * 3}
    leaves = pa.table(
        keys | {"n": [2, 1, 1], "mean_ty": [0.0, 1.0, 3.0], "mean_tt": [0.5] * 3}
    )
    forest = HonestForestModel(
        "one tree", ["a", "b"], {"splits": splits, "leaves": leaves}
    )
    contributions_df = with_contributions(
        forest, spark.range(3).selectExpr("id AS a", "id - 1 AS b")
    ).orderBy("a")
    assert contributions_df.drop("a", "b").collect() == [
        (0, 2, [-2, 0]),
        (2, 2, [2, -2]),
        (6, 2, [2, 2]),
    ]


def test_standard_errors_do_not_materialize_full_unit_by_group_array():
    rng, n_units = np.random.default_rng(3), 10_001
    moments = rng.random((50, 32, 2))
    leaf_ids = rng.integers(0, 50, (4, n_units))
    sums = moments[leaf_ids].sum(axis=0)
    is_populated = np.arange(50) > 9
    tracemalloc.start()
    try:
        actual = honest_leaves._estimate_effects(
            moments, is_populated, leaf_ids, n_units
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    np.testing.assert_allclose(
        actual,
        [(leaf_ids > 9).sum(axis=0), *honest_leaves._effect_and_error(sums)],
        rtol=1e-12,
    )
    assert peak_bytes < sums.nbytes / 4


@pytest.mark.parametrize("column_levels", [0, 2, 4])
def test_router_reaches_leaves_above_and_below_column_levels(
    monkeypatch, column_levels
):
    monkeypatch.setattr("liftline.models.trees.COLUMN_LEVELS", column_levels)
    right_skewed_tree = pa.table(
        [[0] * 6, [1, 3, 7, 15, 31, 63], ["a"] * 6, list(range(6))],
        schema=SPLITS_SCHEMA,
    )
    router = LeafRouter(right_skewed_tree, ["a"])
    (leaves,) = router.route(np.arange(7.0)[None])
    assert [router.leaves[leaf][1] for leaf in leaves] == [2, 6, 14, 30, 62, 126, 127]
