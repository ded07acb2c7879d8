"""Test the physical plan properties that the library relies on to scale to large tables."""

from __future__ import annotations

import re

import pytest

from liftline.queries import catalog


@pytest.fixture
def plan_of(spark, folder, capsys):
    def explain(name):
        catalog()[name](spark, folder).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name", ["stratified_split", "subsample_n", "quartile_cut", "preprocess"]
)
def test_unit_labelling_does_not_shuffle(plan_of, name):
    assert "Exchange" not in plan_of(name)


def test_scan_prunes_unused_columns(plan_of):
    [read_schema] = re.findall(r"ReadSchema: (\S+)", plan_of("class_balance"))
    assert read_schema == "struct<treatment:int,visit:int,conversion:int>"


def test_cohort_and_flag_filters_are_pushed_down(plan_of):
    [pushed_filters] = re.findall(r"PushedFilters: (.*)", plan_of("min_leaf_rule"))
    assert "EqualTo(cohort,train)" in pushed_filters
    assert "In(treatment, [0,1])" in pushed_filters


def test_reading_one_split_prunes_partitions(plan_of):
    assert re.search(
        r"PartitionFilters: .*split#\d+ = val", plan_of("save_and_read_splits")
    )


def test_global_ranking_partitions_windows_by_range_bucket(plan_of):
    partition_keys = re.findall(r"windowspecdefinition\((\w+)", plan_of("roc_curve"))
    assert set(partition_keys) == {"slab"}


@pytest.mark.parametrize("name", ["feature_density"])
def test_grid_queries_avoid_cross_joins(plan_of, name):
    assert not re.search("CartesianProduct|NestedLoopJoin", plan_of(name))
