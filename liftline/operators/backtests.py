"""Backtests of targeting policies against experiment data.

Evaluating a policy with the same estimates it selects on is optimistically biased. The experiment provides an
independent evaluation, because the units that a policy selects include both treated and control units.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftline.functions.arms import ArmCounts
from liftline.functions.effects import doubly_robust_effect
from liftline.functions.money import POLICY_COLUMNS, each_policy, returns
from liftline.functions.values import is_finite
from liftline.operators.scores import deduplicate_scores, rank_by_score
from liftline.settings import Policy, Roles


def backtest_budgets(
    scored_units: DataFrame, policies: Sequence[Policy], roles: Roles = Roles()
) -> DataFrame:
    """Compare predicted and observed uplift for the units targeted within budget, per model and policy."""
    ranking = rank_by_score(
        scored_units.where(is_finite("tau_hat")), roles, sums=["tau_hat"]
    )
    observed_uplift = ArmCounts.of(roles.outcome).uplift * F.col("size")
    financials = returns(F.col("n_targeted"), observed_uplift)
    return (
        ranking.prefixes([policy.n_targeted for policy in policies])
        .select("*", each_policy(policies))
        .where(F.col("depth") == F.col("n_targeted"))
        .select(
            "model",
            *POLICY_COLUMNS,
            F.col("size").alias("n_selected"),
            "n_treated",
            F.col("tau_hat").alias("predicted_uplift"),
            observed_uplift.alias("observed_uplift"),
            financials["total_cost"].alias("total_cost"),
            financials["roi"].alias("observed_roi"),
        )
    )


def backtest_contact_rule(
    scores: DataFrame,
    predictions: DataFrame,
    cost_per_contact: float,
    values: Sequence[float],
    roles: Roles = Roles(),
) -> DataFrame:
    """Estimate the profit from contacting every unit whose predicted incremental value exceeds the contact cost.

    Returns one row per model and outcome value. ``predictions`` holds the treatment and outcome flags along with
    ``p_treated``, ``mu0`` and ``mu1``. These make ``estimated_uplift`` doubly robust, with lower variance than the
    difference in means between the arms.
    """
    effect = doubly_robust_effect(
        roles.treatment, roles.outcome, "p_treated", "mu0", "mu1"
    )
    effects = predictions.select(roles.unit_id, effect.alias("effect")).where(
        is_finite("effect")
    )
    value = F.col("value_per_outcome")
    is_contacted = F.col("tau_hat") * value > cost_per_contact

    def zero_unless_contacted(column: str) -> Column:
        return F.when(is_contacted, F.col(column)).otherwise(0.0)

    return (
        deduplicate_scores(scores.where(is_finite("tau_hat")), roles)
        .join(effects, roles.unit_id)
        .withColumn(
            "value_per_outcome", F.explode(F.lit(sorted(set(map(float, values)))))
        )
        .groupBy("model", value)
        .agg(
            F.count("*").alias("n"),
            F.count_if(is_contacted).alias("n_contacted"),
            F.sum(zero_unless_contacted("tau_hat")).alias("predicted_uplift"),
            F.sum(zero_unless_contacted("effect")).alias("estimated_uplift"),
            (
                F.sqrt(F.count("*")) * F.stddev_samp(zero_unless_contacted("effect"))
            ).alias("std_error"),
        )
        .withColumn(
            "profit",
            F.col("estimated_uplift") * value - F.col("n_contacted") * cost_per_contact,
        )
    )
