"""Tests for boosting on the large-table code path, compared with Spark ML where no random sampling is involved."""

from __future__ import annotations

import math
from functools import partial
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.sql import functions as F

from liftline import Boosting, Settings
from liftline.models import binned, binned_boosting, components
from liftline.models.components import (
    as_vector,
    fit_boosted_classifier,
    fit_boosted_regressor,
    predict,
)
from liftline.runtime import cache_row_count
from tests.helpers import assert_same_rows

FEATURE_COLUMNS = ("a", "b", "c", "d")
BATCH_SIZE_KEY = "spark.sql.execution.arrow.maxRecordsPerBatch"


@pytest.mark.parametrize(
    ("fit", "label"),
    [
        (partial(fit_boosted_classifier, positive_weight=2.5), "visit"),
        (fit_boosted_regressor, "outcome_residual"),
    ],
)
def test_saved_model_matches_spark_ml_without_sampling(
    coarse_rows, count_as_large, fit, label, tmp_path
):
    settings = Settings(
        boosting=Boosting(rounds=7, row_share=1, feature_share=1, bins=16)
    )
    expected = fit(coarse_rows, FEATURE_COLUMNS, label, settings)
    count_as_large()
    fit(coarse_rows, FEATURE_COLUMNS, label, settings).save(str(tmp_path / "model"))
    loaded = type(expected).load(str(tmp_path / "model"))
    assert_same_rows(
        *(
            predict(model, coarse_rows, FEATURE_COLUMNS, "p")
            for model in (loaded, expected)
        )
    )


def test_sampling_is_independent_of_arrow_batch_size(
    spark, coarse_rows, count_as_large
):
    count_as_large()
    fit = partial(
        fit_boosted_regressor,
        coarse_rows,
        FEATURE_COLUMNS,
        "visit",
        Settings(boosting=Boosting(rounds=2, bins=4)),
    )
    expected = fit()
    spark.conf.set(BATCH_SIZE_KEY, "333")
    try:
        actual = fit()
    finally:
        spark.conf.unset(BATCH_SIZE_KEY)
    assert_same_rows(
        *(
            predict(model, coarse_rows, FEATURE_COLUMNS, "p")
            for model in (actual, expected)
        )
    )


def test_constant_label_produces_single_node_trees(coarse_rows, count_as_large):
    count_as_large()
    df = coarse_rows.withColumn("label", F.lit(0.25))
    model = fit_boosted_regressor(
        df, FEATURE_COLUMNS, "label", Settings(boosting=Boosting(rounds=2))
    )
    assert model.totalNumNodes == 2
    assert predict(model, df, FEATURE_COLUMNS, "p").select(
        "p"
    ).distinct().collect() == [(0.25,)]


@pytest.mark.parametrize("most_tasks_collected", [1, 4])
def test_histogram_subtraction_preserves_predictions(
    coarse_rows, count_as_large, monkeypatch, most_tasks_collected
):
    count_as_large()
    monkeypatch.setattr(binned, "MOST_TASKS_COLLECTED", most_tasks_collected)
    inputs = [*FEATURE_COLUMNS[:2], "treatment_residual"]
    settings = Settings(boosting=Boosting(rounds=3, depth=4))
    with_subtraction = fit_boosted_classifier(
        coarse_rows, inputs, "visit", settings, positive_weight=2.3
    )
    monkeypatch.setattr(binned_boosting, "MOST_SHALLOW_LEVELS", 0)
    without_subtraction = fit_boosted_classifier(
        coarse_rows, inputs, "visit", settings, positive_weight=2.3
    )
    assert_same_rows(
        *(
            predict(model, coarse_rows, inputs, "p")
            for model in (with_subtraction, without_subtraction)
        )
    )


def test_non_root_levels_aggregate_at_most_half_the_rows(
    spark, coarse_rows, count_as_large, monkeypatch
):
    count_as_large()
    rows_processed = spark.sparkContext.accumulator(0)

    def compute_negative_gradient(labels, margins):
        rows_processed.add(len(labels))
        return labels - margins

    monkeypatch.setattr(binned_boosting, "_squared_descent", compute_negative_gradient)
    fit_boosted_regressor(
        coarse_rows,
        FEATURE_COLUMNS,
        "chance",
        Settings(boosting=Boosting(rounds=2, depth=3)),
    )
    assert coarse_rows.count() < rows_processed.value <= 2 * coarse_rows.count()


@pytest.mark.parametrize("rounds", [1, 5, 7])
def test_large_classifier_is_calibrated_without_scoring_pass(
    coarse_rows, count_as_large, monkeypatch, rounds
):
    count_as_large()
    settings = Settings(boosting=Boosting(rounds=rounds, depth=2))
    with monkeypatch.context() as patch:
        patch.setattr(components, "predict", Mock(side_effect=AssertionError))
        model = fit_boosted_classifier(
            coarse_rows, FEATURE_COLUMNS, "visit", settings, positive_weight=3
        )
    error = (1 + 2 * F.col("visit")) * (F.col("p") - F.col("visit"))
    assert predict(model, coarse_rows, FEATURE_COLUMNS, "p").agg(F.avg(error)).first()[
        0
    ] == pytest.approx(0, abs=1e-6)


def test_loaded_large_model_vectorised_scoring_matches_spark_ml(
    coarse_rows, count_as_large, tmp_path
):
    count_as_large()
    fitted = fit_boosted_regressor(
        coarse_rows,
        FEATURE_COLUMNS,
        "chance",
        Settings(boosting=Boosting(rounds=2, depth=5)),
    )
    fitted.save(str(tmp_path / "model"))
    model = type(fitted).load(str(tmp_path / "model"))
    edge_case_value = F.get(
        F.lit([math.nan, math.inf, -math.inf, 0.25]), (F.col("unit_id") % 8).cast("int")
    )
    df = coarse_rows.withColumn("a", F.coalesce(edge_case_value, "a"))
    scored_df = predict(model, df, FEATURE_COLUMNS, "prediction")
    assert (
        "ArrowEvalPython" in scored_df._jdf.queryExecution().executedPlan().toString()
    )
    expected_df = model.transform(df.withColumn("features", as_vector(FEATURE_COLUMNS)))
    assert_same_rows(
        scored_df["unit_id", "prediction"], expected_df["unit_id", "prediction"]
    )


def test_small_node_spanning_many_blocks_is_aggregated_in_one_batch():
    rng = np.random.default_rng(1)
    tree = binned.Tree(0, 2)
    batch_sizes = []
    bins = rng.integers(0, 10, (3, 4000), np.uint8)
    labels = rng.normal(size=4000)
    blocks = [
        ((0, i), bins[:, i : i + 100], (labels[i : i + 100],), ())
        for i in range(0, 4000, 100)
    ]
    tree.cut[1] = 0

    def get_targets(batch):
        batch_sizes.append(batch.size)
        return np.ones(batch.size), batch.values[0]

    [sums] = binned.node_histograms(
        tree, [2], [10] * 3, lambda block: block.values[0] < 1, get_targets, blocks
    )
    mask = (bins[0] == 0) & (labels < 1)
    expected = [
        np.concatenate([np.bincount(bin_ids, mask * term, 10) for bin_ids in bins])
        for term in (1, labels)
    ]
    np.testing.assert_allclose(sums, expected, rtol=1e-12)
    assert batch_sizes == [mask.sum()]


def test_task_closure_is_serialised_once_per_fit(
    coarse_rows, count_as_large, monkeypatch
):
    count_as_large()
    serialise = Mock(return_value=(partial, (np.subtract,)))

    class SerialisationSpy:
        def __reduce__(self):
            return serialise()

    monkeypatch.setattr(binned_boosting, "_squared_descent", SerialisationSpy())
    model = fit_boosted_regressor(
        coarse_rows,
        FEATURE_COLUMNS,
        "chance",
        Settings(boosting=Boosting(rounds=2, depth=2)),
    )
    assert (model.totalNumNodes, serialise.call_count) == (14, 1)


@pytest.mark.parametrize(
    ("n_rows", "local", "n_tasks", "copies"),
    [(900_000, True, 3, 1), (2_100_000, True, 4, 1), (5_000_000, False, 5, 2)],
)
def test_blocks_use_few_partitions_and_are_replicated_on_cluster(
    coarse_rows, monkeypatch, n_rows, local, n_tasks, copies
):
    layouts = set()
    original_total_of_tasks = binned.total_of_tasks

    def record_layout(blocks, aggregate_fn):
        layouts.add((blocks.getNumPartitions(), blocks.getStorageLevel().replication))
        return original_total_of_tasks(blocks, aggregate_fn)

    monkeypatch.setattr(binned, "total_of_tasks", record_layout)
    monkeypatch.setattr(binned_boosting, "is_local", lambda _: local)
    monkeypatch.setattr(binned_boosting, "ROUNDS_PER_UPDATE", 1)
    df = cache_row_count(coarse_rows.repartition(8, "unit_id"), n_rows)
    fit_boosted_regressor(
        df, FEATURE_COLUMNS, "chance", Settings(boosting=Boosting(rounds=2, depth=1))
    )
    assert layouts == {(n_tasks, copies)}
