"""Effect estimates that account for the winner's curse, repeated significance testing and missing outcomes."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from liftline.functions.arms import ArmCounts, arm_counts
from liftline.functions.values import is_binary, utc_date
from liftline.runtime import materialize
from liftline.settings import Roles


def _filter_campaign_units(units: DataFrame, roles: Roles) -> DataFrame:
    return units.where(
        is_binary(roles.treatment, roles.outcome) & F.col(roles.campaign).isNotNull()
    )


def _uplift_variance(arms: ArmCounts, rate: Column) -> Column:
    """Return the uplift variance assuming both arms have the outcome ``rate``, or null if an arm is empty."""
    return (
        rate
        * (1 - rate)
        * (
            F.try_divide(F.lit(1), arms.n_treated)
            + F.try_divide(F.lit(1), arms.n_control)
        )
    )


def _aggregate_to_literal(df: DataFrame, agg_expr: Column) -> Column:
    return F.lit(df.agg(agg_expr).first()[0]).cast("double")


def shrunken_effects(units: DataFrame, roles: Roles = Roles()) -> DataFrame:
    """Shrink the effect of each campaign that has both arms towards ``common_effect``; noisier effects shrink more.

    This corrects for the winner's curse among many small campaigns. ``between_sd``, the standard deviation of the true
    effects, is estimated by the method of moments (DerSimonian and Laird, 1986), and ``own_weight`` is the weight on
    a campaign's observed ``effect``. Sampling variance uses the outcome rate pooled over these campaigns, so a
    campaign with no positive outcomes is not treated as precisely estimated.
    """
    arms = ArmCounts.of(roles.outcome)
    effect = F.col("effect")
    variance = F.col("variance")
    counts = (
        _filter_campaign_units(units, roles)
        .groupBy(roles.campaign)
        .agg(*arm_counts(roles.treatment, roles.outcome))
    )
    campaigns = materialize(
        counts.withColumn("effect", arms.uplift).dropna(subset="effect")
    )
    pooled_rate = _aggregate_to_literal(
        campaigns,
        F.sum(arms.hits_treated + arms.hits_control)
        / F.sum(arms.n_treated + arms.n_control),
    )
    campaigns = campaigns.withColumn(
        "variance", F.nullifzero(_uplift_variance(arms, pooled_rate))
    )

    precision = F.sum(1 / variance)
    excess_q = (
        F.sum(effect**2 / variance)
        - F.sum(effect / variance) ** 2 / precision
        - (F.count("*") - 1)
    )
    raw_between_var = F.when(
        F.count("*") > 1,
        F.try_divide(excess_q, precision - F.sum(variance**-2) / precision),
    )
    between_var = _aggregate_to_literal(
        campaigns, F.greatest(raw_between_var, F.lit(0.0))
    )
    weighted_mean = F.sum(effect / (variance + between_var)) / F.sum(
        1 / (variance + between_var)
    )
    common_effect = _aggregate_to_literal(campaigns, F.zeroifnull(weighted_mean))
    own_weight = F.zeroifnull(between_var / (variance + between_var))
    return campaigns.select(
        roles.campaign,
        "n_treated",
        "n_control",
        effect,
        common_effect.alias("common_effect"),
        F.sqrt(between_var).alias("between_sd"),
        own_weight.alias("own_weight"),
        (common_effect + own_weight * (effect - common_effect)).alias(
            "shrunken_effect"
        ),
    )


def sequential_intervals(
    units: DataFrame,
    expected_effect: float,
    roles: Roles = Roles(),
    time_col: str = "assigned_at",
    significance: float = 0.05,
) -> DataFrame:
    """Compute the cumulative ``effect`` and an always-valid confidence interval per campaign and UTC ``day``.

    Fixed-horizon intervals inflate the false positive rate under optional stopping. These intervals form a
    normal-mixture confidence sequence (Robbins, 1970): for large arms, the probability that any day's interval misses
    the true effect is at most ``significance``. They are tuned for effects of about ``expected_effect``. ``decided``
    stays true from the first day whose interval excludes zero. Units without a timestamp are excluded.
    """
    if expected_effect <= 0 or not 0 < significance < 1:
        raise ValueError(
            "expected_effect must be positive, and significance between 0 and 1"
        )
    dated_units = (
        _filter_campaign_units(units, roles)
        .withColumn("day", utc_date(time_col))
        .dropna(subset="day")
    )
    daily_counts = dated_units.groupBy(roles.campaign, "day").agg(
        *arm_counts(roles.treatment, roles.outcome)
    )

    cumulative_window = Window.partitionBy(roles.campaign).orderBy("day")
    arms = ArmCounts.of(roles.outcome).summed_over(cumulative_window)
    n = arms.n_treated + arms.n_control
    # Laplace smoothing keeps the variance positive before the first outcome is observed.
    variance = _uplift_variance(
        arms, (arms.hits_treated + arms.hits_control + 1) / (n + 2)
    )
    variance_ratio = 1 + expected_effect**2 / variance
    margin = (
        variance
        / expected_effect
        * F.sqrt(variance_ratio * F.log(variance_ratio / significance**2))
    )
    interval_cols = {
        "n": n,
        "effect": arms.uplift,
        "low": arms.uplift - margin,
        "high": arms.uplift + margin,
    }
    excludes_zero = F.coalesce((F.col("low") > 0) | (F.col("high") < 0), F.lit(False))
    intervals = daily_counts.withColumns(interval_cols).select(
        roles.campaign, "day", *interval_cols
    )
    return intervals.withColumn(
        "decided", F.bool_or(excludes_zero).over(cumulative_window)
    )


def missing_outcome_bounds(units: DataFrame, roles: Roles = Roles()) -> DataFrame:
    """Compute the complete-case ``effect`` for each outcome, with worst-case bounds over the missing values.

    Dropping units whose outcome is not 0 or 1 assumes that they are missing at random. ``low`` and ``high`` make no
    such assumption (Manski, 1990): they impute 1 for the missing outcomes of one arm and 0 for those of the other.
    """
    is_observed = F.coalesce(is_binary("value"), F.lit(False))
    counts = (
        units.where(is_binary(roles.treatment))
        .unpivot(roles.treatment, list(roles.outcomes), "outcome", "value")
        .withColumns({"hits": F.col("value").eqNullSafe(1), "missing": ~is_observed})
        .groupBy("outcome")
        .agg(*arm_counts(roles.treatment, "hits", "missing"))
    )
    arms = ArmCounts.of("hits")
    missing_treated = F.col("missing_treated")
    missing_control = F.col("missing_control")
    arms_by_estimate = {
        "effect": replace(
            arms,
            n_treated=arms.n_treated - missing_treated,
            n_control=arms.n_control - missing_control,
        ),
        "low": replace(arms, hits_control=arms.hits_control + missing_control),
        "high": replace(arms, hits_treated=arms.hits_treated + missing_treated),
    }
    effects = (
        adjusted_arms.uplift.alias(name)
        for name, adjusted_arms in arms_by_estimate.items()
    )
    return counts.select(
        "outcome", "n_treated", "n_control", missing_treated, missing_control, *effects
    )
