from __future__ import annotations

import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from liftline import Settings
from liftline.operators import sampling
from liftline.queries import preparation
from tests.helpers import assert_same_rows
from tests.made_up import N_UNITS


def _units(spark, n):
    flags = {
        "treatment": (F.col("id") % 7 > 0).cast("int"),
        "visit": (F.col("id") % 11 == 0).cast("int"),
    }
    return spark.range(n).withColumns(flags).withColumnRenamed("id", "unit_id")


def test_samples_have_exact_sizes_and_are_uncorrelated_with_ids(spark, folder):
    samples = preparation.subsample_n(spark, folder).toPandas()
    assert (len(samples), samples["in_default"].sum(), samples["in_small"].sum()) == (
        N_UNITS,
        N_UNITS,
        1000,
    )
    assert abs(samples["in_small"].corr(samples["unit_id"])) < 0.04


@pytest.mark.parametrize("size", [0, 1, 49, 50, 51])
def test_subsample_returns_input_rows_without_replacement(spark, size):
    units = _units(spark, 50)
    sample = sampling.subsample(units, size, "unit_id", seed=1).collect()
    assert len(set(sample)) == len(sample) == min(size, 50)
    assert set(sample) <= set(units.collect())


def test_different_seeds_produce_different_samples(spark):
    first, second = (
        set(sampling.subsample(_units(spark, 1000), 100, "unit_id", seed).collect())
        for seed in (1, 2)
    )
    assert len(first & second) < 25


def test_stratified_split_preserves_stratum_proportions(spark, folder, frames):
    split = preparation.stratified_split(spark, folder).toPandas()
    n = frames["trial_units"][["treatment", "visit"]].isin([0, 1]).all(axis=1).sum()
    counts = pd.crosstab(split["stratum"], split["split"])
    n_test = math.ceil(n / 5)
    n_val = math.ceil((n - n_test) / 8)
    assert list(counts.index) == ["0_0", "0_1", "1_0", "1_1"]
    assert counts.sum().to_dict() == {
        "test": n_test,
        "val": n_val,
        "train": n - n_test - n_val,
    }
    assert (counts["test"] - counts.sum(axis=1) * n_test / n).abs().max() < 1
    assert (
        counts["val"] - (counts["val"] + counts["train"]) * n_val / (n - n_test)
    ).abs().max() < 1


def test_random_split_holds_out_20_percent(spark, folder):
    split = preparation.random_split(spark, folder).toPandas()
    assert split["split"].value_counts().to_dict() == {
        "train": N_UNITS * 4 // 5,
        "test": N_UNITS // 5,
    }
    assert abs((split["split"] == "test").corr(split["unit_id"])) < 0.04


def test_split_is_independent_of_row_order_and_partitioning(spark):
    units = _units(spark, 3000)
    reordered = units.orderBy(F.desc("unit_id")).repartition(3)
    assert_same_rows(
        sampling.stratified_split(units), sampling.stratified_split(reordered)
    )


@pytest.mark.parametrize(
    ("n", "settings", "sizes"),
    [
        (0, Settings(), {}),
        (1, Settings(), {"test": 1}),
        (15, Settings(), {"test": 3, "val": 2, "train": 10}),
        (100, Settings(test_share=0.07, val_share=0), {"test": 7, "train": 93}),
    ],
)
def test_split_sizes_are_rounded_up_exactly(spark, n, settings, sizes):
    assert (
        dict(
            sampling.stratified_split(_units(spark, n), settings)
            .groupBy("split")
            .count()
            .collect()
        )
        == sizes
    )


def test_fold_sizes_differ_by_at_most_one_per_stratum(spark):
    folds = sampling.with_folds(
        _units(spark, 1003), 5, ["treatment", "visit"], "unit_id", seed=3
    ).toPandas()
    counts = pd.crosstab([folds["treatment"], folds["visit"]], folds["fold"])
    assert list(counts.columns) == [0, 1, 2, 3, 4]
    assert (counts.max(axis=1) - counts.min(axis=1)).max() <= 1


def test_sampling_rejects_invalid_input(spark):
    units = _units(spark, 20)
    with pytest.raises(ValueError, match="negative"):
        sampling.subsample(units, -1, "unit_id", seed=1)
    with pytest.raises(ValueError, match="something to train on"):
        sampling.stratified_split(units, Settings(test_share=0.9, val_share=0.1))
    with pytest.raises(ValueError, match="20 units have neither 0 nor 1"):
        sampling.stratified_split(units.withColumn("visit", F.lit(2)))
