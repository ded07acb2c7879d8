"""Average treatment effects (ATE) for the whole experiment, per split and per campaign."""

from __future__ import annotations

from statistics import NormalDist

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftline.functions.arms import ArmCounts, arm_counts
from liftline.functions.effects import doubly_robust_effect, expected_outcome
from liftline.functions.values import is_binary, is_finite
from liftline.operators.joins import fill_missing_keys
from liftline.settings import SPLITS, Roles


def effects_by_cohort(units: DataFrame, roles: Roles = Roles()) -> DataFrame:
    """Compute the ATE and its standard error per outcome and ``scope`` (all units, or a single cohort).

    A unit is included for an outcome only if both its treatment and that outcome are 0 or 1.
    """
    counts = (
        units.unpivot(
            [roles.cohort, roles.treatment], list(roles.outcomes), "outcome", "hits"
        )
        .where(is_binary(roles.treatment, "hits"))
        .groupBy(roles.cohort, "outcome")
        .agg(*arm_counts(roles.treatment, "hits"))
    )
    totals = (
        counts.withColumn("scope", F.explode(F.array(F.lit("all"), roles.cohort)))
        .groupBy("scope", "outcome")
        .agg(*(F.sum(name).alias(name) for name in counts.columns[2:]))
    )
    arms = ArmCounts.of("hits")
    return fill_missing_keys(
        totals,
        ["n_treated", "n_control"],
        scope=("all", *SPLITS),
        outcome=roles.outcomes,
    ).select(
        "scope",
        "outcome",
        "n_treated",
        "n_control",
        arms.rate_treated.alias("rate_treated"),
        arms.rate_control.alias("rate_control"),
        arms.uplift.alias("ate"),
        arms.std_error.alias("std_error"),
    )


def effects_by_campaign(
    units: DataFrame, campaigns: DataFrame, roles: Roles = Roles()
) -> DataFrame:
    """Compute the ATE per campaign, treating each as a separate experiment.

    ``ratio_z`` is the z-score of the treated count against the planned share; a large magnitude indicates a
    sample ratio mismatch.
    """
    counts = (
        units.where(is_binary(*roles.flags) & F.col(roles.campaign).isNotNull())
        .groupBy(roles.campaign)
        .agg(*arm_counts(*roles.flags))
    )
    planned_share = F.col("planned_treated_share")
    n = F.col("n_treated") + F.col("n_control")
    ratio_z = F.try_divide(
        F.col("n_treated") - n * planned_share,
        F.sqrt(n * planned_share * (1 - planned_share)),
    )
    return counts.join(campaigns, roles.campaign, "left").select(
        roles.campaign,
        "campaign_name",
        "n_treated",
        "n_control",
        *(
            ArmCounts.of(outcome).uplift.alias(f"{outcome}_ate")
            for outcome in roles.outcomes
        ),
        ArmCounts.of(roles.outcome).std_error.alias(f"{roles.outcome}_std_error"),
        F.when((planned_share > 0) & (planned_share < 1), ratio_z).alias("ratio_z"),
    )


def detectable_effects(
    units: DataFrame,
    target_effect: float,
    roles: Roles = Roles(),
    significance: float = 0.05,
    power: float = 0.8,
) -> DataFrame:
    """Compute the minimum detectable effect and required sample size per campaign.

    ``detectable_effect`` is the smallest true effect that a two-sided test detects with the given ``power``.
    ``n_needed`` is the sample size required to detect ``target_effect`` at the same treated share. Both are null if
    an arm is empty or the outcome is constant.
    """
    counts = (
        units.where(
            is_binary(roles.treatment, roles.outcome)
            & F.col(roles.campaign).isNotNull()
        )
        .groupBy(roles.campaign)
        .agg(F.avg(roles.outcome).alias("pooled_rate"), *arm_counts(roles.treatment))
    )
    rate, n_treated, n_control = map(F.col, ("pooled_rate", "n_treated", "n_control"))
    std_error = F.sqrt(
        rate
        * (1 - rate)
        * (F.try_divide(F.lit(1), n_treated) + F.try_divide(F.lit(1), n_control))
    )
    z_multiplier = NormalDist().inv_cdf(1 - significance / 2) + NormalDist().inv_cdf(
        power
    )
    detectable_effect = F.when(std_error > 0, z_multiplier * std_error)
    n_needed = F.ceil(
        (n_treated + n_control) * (detectable_effect / target_effect) ** 2
    )
    return counts.withColumns(
        {"detectable_effect": detectable_effect, "n_needed": n_needed}
    )


def adjusted_effects(predictions: DataFrame, roles: Roles = Roles()) -> DataFrame:
    """Estimate the ATE by difference in means and by three estimators that use ``p_treated``, ``mu0`` and ``mu1``.

    ``weighted`` is inverse propensity weighting (IPW), ``doubly_robust`` is augmented IPW, and ``residual``
    regresses outcome residuals on treatment residuals. Under valid randomisation all four agree. Units whose
    propensity is not strictly between 0 and 1 cannot be weighted and are excluded from all four.
    """
    t, y, p, mu0, mu1 = map(
        F.col, (roles.treatment, roles.outcome, "p_treated", "mu0", "mu1")
    )
    estimators = {
        "difference": F.avg(F.when(t == 1, y)) - F.avg(F.when(t == 0, y)),
        "weighted": F.avg(F.try_divide(t * y, p) - F.try_divide((1 - t) * y, 1 - p)),
        "doubly_robust": F.avg(
            doubly_robust_effect(
                roles.treatment, roles.outcome, "p_treated", "mu0", "mu1"
            )
        ),
        "residual": F.try_divide(
            F.sum((t - p) * (y - expected_outcome(p, mu0, mu1))),
            F.sum((t - p) * (t - p)),
        ),
    }
    return (
        predictions.where(is_finite(mu0, mu1) & (p > 0) & (p < 1))
        .agg(
            F.count("*").alias("n"),
            *(estimate.alias(name) for name, estimate in estimators.items()),
        )
        .unpivot("n", list(estimators), "estimator", "estimate")
        .select("estimator", "n", "estimate")
    )
