"""Tests for forests on the large-table code path, compared with Spark ML where no random sampling is involved."""

from __future__ import annotations

from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.sql import functions as F

from liftline import Forest, Roles, Settings
from liftline.models import binned, binned_forests
from liftline.models.base import prepare_training_set
from liftline.models.binned import BinnedRows, Growth
from liftline.models.causal_forest import choose_splits, crossfit
from liftline.models.components import fit_forest_classifier, predict
from tests.helpers import assert_same_rows

FEATURE_COLUMNS = ("a", "b", "c", "d")
SETTINGS = Settings(
    Roles(features=FEATURE_COLUMNS, skewed=()),
    forest=Forest(trees=12, depth=6, bins=16),
)


def test_splits_match_spark_ml_for_each_tree_group(coarse_rows, count_as_large):
    unit_id = F.col("unit_id")
    group_filters = {
        range(0, 2): unit_id % 2 == 0,
        range(2, 3): unit_id % 3 == 1,
        range(3, 4): F.lit(False),
    }
    expected = choose_splits(coarse_rows, group_filters, SETTINGS, min_leaf_size=40)
    count_as_large()
    assert max(expected["node_no"].to_pylist()) >= 2**5
    assert_same_rows(
        choose_splits(coarse_rows, group_filters, SETTINGS, min_leaf_size=40), expected
    )


def test_large_random_forest_recovers_label_probability(coarse_rows, count_as_large):
    count_as_large()
    scored = predict(
        fit_forest_classifier(coarse_rows, FEATURE_COLUMNS, "visit", SETTINGS),
        coarse_rows,
        FEATURE_COLUMNS,
        "p",
    ).toPandas()
    assert scored["p"].mean() == pytest.approx(scored["visit"].mean(), abs=0.01)
    assert np.corrcoef(scored["p"], scored["chance"])[0, 1] > 0.95


@pytest.mark.parametrize("min_leaf_size", [1, 30])
def test_packed_integer_sums_produce_same_trees(coarse_rows, min_leaf_size):
    def sample_rows(block, tree_no):
        weights = (block.lots(0, tree_no) % 4).astype(np.int8)
        return slice(None), weights, weights * block.values[0]

    with BinnedRows(
        coarse_rows, FEATURE_COLUMNS, [2 * F.col("visit") - 1], 16, 0
    ) as rows:
        unpacked, packed = (
            rows.grow([0], sample_rows, Growth(5, 2, 0, min_leaf_size, pack))[0]
            for pack in (False, True)
        )
    assert len(unpacked.rules(rows.edges)) > 15
    assert packed.rules(rows.edges) == unpacked.rules(rows.edges)
    np.testing.assert_array_equal(packed.mean, unpacked.mean)


def test_non_root_levels_aggregate_at_most_half_the_rows(
    spark, coarse_rows, count_as_large, monkeypatch
):
    count_as_large()
    rows_processed = spark.sparkContext.accumulator(0)
    original_terms = Growth.terms

    class CountingGrowth(Growth):
        def terms(self, weights, weighted_labels):
            rows_processed.add(len(weights))
            return original_terms(self, weights, weighted_labels)

    monkeypatch.setattr(binned_forests, "Growth", CountingGrowth)
    choose_splits(coarse_rows, {range(1): F.lit(True)}, SETTINGS, min_leaf_size=40)
    n_rows = coarse_rows.count()
    n_levels = SETTINGS.forest.depth
    assert n_rows < rows_processed.value <= n_rows + (n_levels - 1) * n_rows / 2


@pytest.mark.parametrize("cells_per_pass", [1, binned.CELLS_PER_PASS])
def test_histogram_subtraction_produces_same_trees(
    coarse_rows, count_as_large, monkeypatch, cells_per_pass
):
    count_as_large()
    settings = Settings(forest=Forest(trees=3, depth=6, bins=16))
    with monkeypatch.context() as patch:
        patch.setattr(binned, "CELLS_PER_PASS", cells_per_pass)
        with_subtraction = fit_forest_classifier(
            coarse_rows, FEATURE_COLUMNS, "visit", settings
        )
    monkeypatch.setattr(binned, "LIGHTER_SHARE", 1)
    without_subtraction = fit_forest_classifier(
        coarse_rows, FEATURE_COLUMNS, "visit", settings
    )
    for tree, expected in zip(
        with_subtraction.trees, without_subtraction.trees, strict=True
    ):
        assert tree.rules(with_subtraction.edges) == expected.rules(
            without_subtraction.edges
        )
        np.testing.assert_array_equal(tree.mean, expected.mean)


def test_crossfit_bins_each_fold_once_for_both_forests(
    tables, count_as_large, monkeypatch
):
    count_as_large()
    monkeypatch.setattr(
        binned_forests, "BinnedRows", binning_spy := Mock(wraps=BinnedRows)
    )
    settings = Settings(forest=Forest(trees=2, depth=2))
    oof_df = crossfit(prepare_training_set(tables.usable_units("train")), settings)
    features = settings.roles.features
    assert binning_spy.call_count == 2
    fold_df = binning_spy.call_args.args[0]
    scored = oof_df.where(F.col("fold") != fold_df.first()["fold"])
    for label in ("visit", "treatment"):
        scored = predict(
            fit_forest_classifier(fold_df, features, label, settings),
            scored,
            features,
            f"{label}_alone",
        )
    scored = scored.toPandas()
    np.testing.assert_array_equal(
        scored[["outcome_hat", "treatment_hat"]],
        scored[["visit_alone", "treatment_alone"]],
    )


@pytest.mark.parametrize(
    "inputs", [FEATURE_COLUMNS[:1], FEATURE_COLUMNS, (*FEATURE_COLUMNS, "chance")]
)
def test_feature_pairing_and_split_bitmasks_produce_same_trees(
    coarse_rows, count_as_large, monkeypatch, inputs
):
    count_as_large()
    forests = []
    settings = Settings(forest=Forest(trees=2, depth=6, bins=16))
    for rows_per_cell, bins_per_tree in ((0, 1000), (10**9, 0)):
        monkeypatch.setattr(binned, "ROWS_PER_PAIR_CELL", rows_per_cell)
        monkeypatch.setattr(binned, "BINS_PER_TREE", bins_per_tree)
        forest = fit_forest_classifier(coarse_rows, inputs, "visit", settings)
        forests.append(
            [(tree.rules(forest.edges), tree.mean.tolist()) for tree in forest.trees]
        )
    assert forests[0] == forests[1]
