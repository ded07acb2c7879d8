"""Order-preserving recalibration of effect estimates, using isotonic regression on observed effects."""

from __future__ import annotations

import numpy as np
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftline.functions.values import is_finite
from liftline.operators.joins import lookup_join
from liftline.runtime import literal_table, materialize
from liftline.settings import Roles


def _fit_isotonic_steps(points: DataFrame) -> tuple[list[float], list[float]]:
    """Fit an isotonic regression and return the starting score and fitted value of each step."""
    model = IsotonicRegression(
        featuresCol="tau_hat", labelCol="effect", weightCol="n"
    ).fit(points)
    predictions = np.clip(model.predictions.toArray(), -1, 1)
    is_step_start = np.diff(predictions, prepend=-np.inf) > 0
    return (
        model.boundaries.toArray()[is_step_start].tolist(),
        predictions[is_step_start].tolist(),
    )


def fit_calibration_maps(scored: DataFrame, roles: Roles = Roles()) -> DataFrame:
    """Fit a non-decreasing step function from score to effect per model; ``effects[i]`` applies from ``starts[i]``.

    The function is a least-squares fit to the inverse-propensity-weighted outcome, whose mean at any score is the
    effect at that score. Models whose finite scores do not cover both arms get no map.
    """
    finite_scores = scored.where(is_finite("tau_hat"))
    treated = F.col(roles.treatment)
    propensity = F.col("share")
    propensities = materialize(
        finite_scores.groupBy("model")
        .agg(F.avg(treated).alias("share"))
        .where((propensity > 0) & (propensity < 1))
    )
    effect = F.avg(
        F.col(roles.outcome) * (treated - propensity) / (propensity * (1 - propensity))
    )
    by_score = lookup_join(finite_scores, propensities, "model").groupBy(
        "model", "tau_hat"
    )
    points = materialize(by_score.agg(effect.alias("effect"), F.count("*").alias("n")))
    maps = [
        (model, *_fit_isotonic_steps(points.where(F.col("model") == model)))
        for model, _ in propensities.collect()
    ]
    return literal_table(
        scored.sparkSession,
        maps,
        "model string, starts array<double>, effects array<double>",
    )


def apply_calibration_maps(scores: DataFrame, maps: DataFrame) -> DataFrame:
    """Add ``tau_calibrated``, which is null for a score that is not finite or whose model has no map.

    Each score's step is found by binary search. Scores below the first step are clamped to it.
    """
    max_steps = maps.agg(F.max(F.size("starts"))).first()[0] or 1
    strides = F.lit([2**bit for bit in reversed(range(max_steps.bit_length()))])
    score = F.col("tau_hat")
    step_index = F.aggregate(
        strides,
        F.lit(0),
        lambda i, stride: F.when(
            F.get("starts", i + stride) <= score, i + stride
        ).otherwise(i),
    )
    calibrated = F.when(is_finite("tau_hat"), F.get("effects", step_index))
    return lookup_join(scores, maps, "model", "left").select(
        *scores.columns, calibrated.alias("tau_calibrated")
    )
