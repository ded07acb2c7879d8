"""Exact ROC curves and AUC. Units are first aggregated by score, so tied scores become a single row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftline.functions.values import descending_sort_key, is_binary, is_finite
from liftline.operators.ranking import Ranking
from liftline.runtime import materialize


def _rank_thresholds(
    rows: DataFrame, score: str, label: str, by: Sequence[str]
) -> Ranking:
    """Rank the distinct finite scores in descending order, with their positive and negative label counts."""
    label_counts = (
        rows.where(is_finite(score) & is_binary(label))
        .groupBy(*by, F.col(score).alias("threshold"))
        .agg(
            F.count_if(F.col(label) == 1).alias("positives"),
            F.count_if(F.col(label) == 0).alias("negatives"),
        )
    )
    return Ranking(
        materialize(label_counts),
        descending_sort_key("threshold"),
        by=by,
        sums=["positives", "negatives"],
    )


def roc_areas(
    rows: DataFrame, score: str, label: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``auc`` per group: the probability that a positive unit scores higher than a negative one.

    Ties count as half. The AUC is null if either class is empty.
    """
    positives_above = F.col("running_positives") - F.col("positives") / 2
    n_pairs = F.sum("positives").cast("double") * F.sum("negatives")
    return (
        _rank_thresholds(rows, score, label, by)
        .all()
        .groupBy(*by)
        .agg(
            F.sum("positives").alias("n_positive"),
            F.sum("negatives").alias("n_negative"),
            F.try_divide(F.sum(F.col("negatives") * positives_above), n_pairs).alias(
                "auc"
            ),
        )
    )


def roc_curve(rows: DataFrame, score: str, label: str) -> DataFrame:
    """Return one ROC point per distinct score, counting the units at or above it, plus point 0 at the origin."""
    ranking = _rank_thresholds(rows, score, label, ())
    origin = ranking.slabs.agg(
        *(F.max(name).alias(name) for name in ("total_positives", "total_negatives"))
    )
    origin = origin.withColumns(
        dict.fromkeys(["rank", "running_positives", "running_negatives"], F.lit(0))
    )
    return (
        ranking.all()
        .unionByName(origin, allowMissingColumns=True)
        .select(
            F.col("rank").alias("point_no"),
            "threshold",
            F.col("running_positives").alias("true_positives"),
            F.col("running_negatives").alias("false_positives"),
            F.try_divide("running_positives", "total_positives").alias("tpr"),
            F.try_divide("running_negatives", "total_negatives").alias("fpr"),
        )
    )
