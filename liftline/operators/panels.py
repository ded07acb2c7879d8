"""Comparison of models that score different sets of units."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from liftline.functions.values import is_finite
from liftline.operators.joins import lookup_join
from liftline.operators.qini import qini_areas, qini_curves, rank_models
from liftline.runtime import materialize
from liftline.settings import Roles


def panel_leaderboard(
    scored: DataFrame, roles: Roles = Roles(), n_bins: int = 100
) -> DataFrame:
    """Compute Qini areas and ranks per panel of models, on the units that have a finite score from all of them.

    The area grows with the number of units, so areas are only comparable on the same units. Panel ``n_models``
    contains the top ``n_models`` models by coverage. Each smaller panel drops the model with the lowest coverage, so
    its set of shared units can only grow.
    """
    finite_scores = scored.where(is_finite("tau_hat"))
    keys = ["n_models", "model"]
    coverage = finite_scores.groupBy("model").agg(F.count("*").alias("n_scored"))
    coverage_rank = F.row_number().over(Window.orderBy(F.desc("n_scored"), "model"))
    n_all = F.count("*").over(Window.orderBy())
    models = materialize(
        coverage.withColumns({"place": coverage_rank, "n_all": n_all.cast("int")})
    )

    model_ranks = F.sort_array(
        F.collect_list("place").over(Window.partitionBy(roles.unit_id))
    )
    panel_scores = (
        lookup_join(finite_scores, models.select("model", "place"), "model")
        .withColumn("places", model_ranks)
        .withColumn(
            "last_panel",
            F.size(F.filter("places", lambda rank, index: rank == index + 1)),
        )
        .where(F.col("place") <= F.col("last_panel"))
        .select(
            *finite_scores.columns,
            F.explode(F.sequence("place", "last_panel")).alias("n_models"),
        )
    )
    areas = qini_areas(
        qini_curves(materialize(panel_scores), roles, n_bins, keys), keys
    )
    panels = models.withColumn(
        "n_models", F.explode(F.sequence("place", "n_all"))
    ).join(areas, keys, "left")
    leaderboard = panels.select(
        *keys, "n_scored", F.col("n").alias("n_shared"), "final_gain", "auuc"
    ).fillna(0)
    return rank_models(leaderboard, within=["n_models"])
