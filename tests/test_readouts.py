"""Test readouts on simulated experiments with known treatment effects."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from liftline.operators.readouts import (
    missing_outcome_bounds,
    sequential_intervals,
    shrunken_effects,
)
from liftline.runtime import literal_table

CAMPAIGNS, DAYS = 400, 40


def simulate_campaigns(spark, units_per_day, effect_sql):
    """Simulate campaigns with a 20% control visit rate and an effect given as a SQL expression of ``campaign_id``."""
    units = spark.range(0, CAMPAIGNS * DAYS * units_per_day, 1, 4).select(
        (F.col("id") % CAMPAIGNS).alias("campaign_id"),
        F.timestamp_seconds(F.floor(F.col("id") / CAMPAIGNS) % DAYS * 86_400).alias(
            "assigned_at"
        ),
        (F.rand(10) < 0.5).cast("int").alias("treatment"),
    )
    return units.withColumn(
        "visit",
        (F.rand(20) < 0.2 + F.col("treatment") * F.expr(effect_sql)).cast("int"),
    )


def test_shrinkage_recovers_effect_distribution_and_reduces_mse(spark):
    result = shrunken_effects(
        simulate_campaigns(spark, 10, "0.02 + 0.06 * (campaign_id % 2)")
    ).toPandas()
    truth = 0.02 + 0.06 * (result["campaign_id"] % 2)
    assert result.loc[0, ["common_effect", "between_sd"]].tolist() == pytest.approx(
        [0.05, 0.03], abs=0.008
    )
    assert np.mean((result["shrunken_effect"] - truth) ** 2) < 0.5 * np.mean(
        (result["effect"] - truth) ** 2
    )


def test_sequential_intervals_detect_effects_and_control_false_positives(spark):
    intervals = sequential_intervals(
        simulate_campaigns(spark, 100, "0.08 * (campaign_id % 2)"), 0.05
    ).toPandas()
    last_day = intervals[intervals["day"] == intervals["day"].max()]
    false_positive_rate, power = last_day.groupby(last_day["campaign_id"] % 2)[
        "decided"
    ].mean()
    assert false_positive_rate <= 0.05
    assert power > 0.95


def test_bounds_impute_missing_outcomes_with_extreme_values(spark):
    visits_by_arm = {1: [1, 1, 0, None], 0: [1, 0, 0, 7, None], None: [1]}
    rows = [
        (arm, visit, 0) for arm, visits in visits_by_arm.items() for visit in visits
    ]
    bounds = missing_outcome_bounds(
        literal_table(spark, rows, "treatment int, visit int, conversion int")
    )
    conversion, visit = (row[1:] for row in sorted(bounds.collect()))
    assert conversion == (4, 5, 0, 0, 0, 0, 0)
    assert visit == pytest.approx(
        (4, 5, 1, 2, 2 / 3 - 1 / 3, 2 / 4 - 3 / 5, 3 / 4 - 1 / 5)
    )
