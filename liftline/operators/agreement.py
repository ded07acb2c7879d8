"""Rank agreement between pairs of models scoring the same units."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftline.functions.values import descending_sort_key, is_finite
from liftline.operators.ranking import Ranking
from liftline.operators.scores import deduplicate_scores
from liftline.runtime import materialize
from liftline.settings import Roles

MODEL_PAIR_COLUMNS = ["model_a", "model_b"]


def rank_agreement(scores: DataFrame, top_k: int, roles: Roles = Roles()) -> DataFrame:
    """Compute Spearman's correlation and the overlap of the ``top_k`` units for each pair of models.

    Models cover different units, so ranks are computed over the units with a finite score from both. After
    deduplication a unit has one row per model, so the number of models bounds the fan-out of the self-join.
    """
    valid_scores = deduplicate_scores(scores.where(is_finite("tau_hat")), roles)
    left, right = (
        valid_scores.toDF(f"model_{side}", roles.unit_id, side) for side in "ab"
    )
    pairs = left.join(right, roles.unit_id).where(F.col("model_a") < F.col("model_b"))
    pairs = pairs.withColumn("on_lists", F.lit(True))

    # Replace each side's score with its centred rank, so the correlation reduces to a ratio of sums.
    centred_rank = F.col("mid_rank") - (F.col("n") + 1) / 2
    in_top_k = F.col("on_lists") & (F.col("rank") <= top_k)
    for side in "ab":
        ranked = Ranking(
            materialize(pairs),
            descending_sort_key(side),
            roles.unit_id,
            by=MODEL_PAIR_COLUMNS,
        ).with_mid_ranks()
        pairs = ranked.withColumns({side: centred_rank, "on_lists": in_top_k}).select(
            *pairs.columns
        )

    a, b = F.col("a"), F.col("b")
    return pairs.groupBy(*MODEL_PAIR_COLUMNS).agg(
        F.count("*").alias("n_shared"),
        F.try_divide(F.sum(a * b), F.sqrt(F.sum(a * a) * F.sum(b * b))).alias(
            "spearman"
        ),
        F.count_if("on_lists").alias("n_both_lists"),
    )
