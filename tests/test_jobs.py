"""Tests for batch job outputs and for behaviour on interruption or rerun."""

from __future__ import annotations

import math
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F
from liftline.operators import late_outcomes
from liftline.plans import maintain
from liftline.queries.modelling import conversion_uplift
from liftline.queries.preparation import prepare_experiment
from tests.helpers import FEATURES, FLAGS, assert_same_rows, run_duckdb_query, usable
from tests.made_up import ROLES


def _latest_version(store, name):
    return int(store.latest(name).rpartition("=")[2]) if store.has(name) else 0


def test_prepare_fits_transforms_on_train_split(spark, folder, frames):
    prepared = (
        prepare_experiment(spark, folder).toPandas().set_index("unit_id").sort_index()
    )
    raw = usable(frames["trial_units"]).set_index("unit_id")
    assert list(prepared.index) == list(raw.index)
    assert (prepared["split"] == "test").sum() == math.ceil(len(raw) / 5)

    expected = raw.copy()
    train = raw[prepared["split"] == "train"]
    for feature in ROLES.skewed:
        train_min = train[feature].min()
        shifted = raw[feature] + (1 - train_min if train_min <= 0 else 0)
        expected[feature] = np.log1p(shifted.where(shifted > -1))
    np.testing.assert_allclose(prepared[FEATURES + FLAGS], expected[FEATURES + FLAGS])
    for outcome in ROLES.outcomes:
        np.testing.assert_allclose(
            prepared[f"weight_{outcome}"], 1 / train[outcome].mean() - 1
        )


def test_no_conversions_yield_null_class_weight_and_zero_effect(
    spark, tables, tmp_path
):
    tables.units().withColumn("conversion", F.lit(0)).write.parquet(
        str(tmp_path / "trial_units.parquet")
    )
    scored_df = conversion_uplift(spark, str(tmp_path))
    assert scored_df.select("class_weight", "tau_hat").distinct().collect() == [
        (None, 0.0)
    ]


def test_outcome_report_merge_is_incremental_and_idempotent(
    tables, folder, store, small_ranges
):
    units_df = tables.units()
    reports_df = tables.read("late_outcomes")
    maintain.merge_outcome_reports(
        reports_df.where("report_id % 2 = 0"), units_df, store
    )
    merged_df = maintain.merge_outcome_reports(
        reports_df.where("report_id % 2 = 1"), units_df, store
    )
    columns = ["unit_id", *FLAGS]
    assert_same_rows(
        merged_df.select(columns),
        run_duckdb_query("merge_late_outcomes", folder).select(columns),
    )
    assert_same_rows(merged_df.drop(*ROLES.outcomes), units_df.drop(*ROLES.outcomes))
    rejected_df = late_outcomes.filter_rejected_reports(
        late_outcomes.validate_reports(reports_df, units_df)
    )
    assert_same_rows(store.read(maintain.QUARANTINE), rejected_df)

    version_before = store.latest(maintain.EXPERIMENT)
    maintain.merge_outcome_reports(reports_df, units_df, store)
    assert_same_rows(store.read(maintain.QUARANTINE), rejected_df)
    assert store.latest(maintain.EXPERIMENT) == version_before
    reasons = {row["reason"] for row in store.read("quarantined_reports").collect()}
    assert reasons == {
        "unknown_outcome",
        "unknown_unit",
        "missing_time",
        "before_assignment",
    }


def test_single_late_report_rewrites_one_range_partition(tables, store, small_ranges):
    units_df = tables.units()
    reports_df = tables.read("late_outcomes")
    maintain.merge_outcome_reports(reports_df.limit(0), units_df, store)
    partitions_before = set(store.pieces(maintain.EXPERIMENT))
    new_df = late_outcomes.filter_valid_reports(
        late_outcomes.validate_reports(reports_df, units_df)
    ).where("is_new")
    maintain.merge_outcome_reports(
        new_df.orderBy("report_id").limit(1), units_df, store
    )
    assert (
        len(partitions_before - set(store.pieces(maintain.EXPERIMENT)))
        == 1
        < len(partitions_before)
    )
