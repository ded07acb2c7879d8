"""Equal-frequency quartiles and the observed uplift within them.

Units are ranked by value and then by id, and rank r of n falls in quartile max(1, ceil(4(r-1)/(n-1))). This keeps the
quartiles equal in size even when most units share one value. It differs from ``ntile(4)`` in how the remainder is
distributed.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftline.functions.arms import ArmCounts, arm_counts, arm_indicators
from liftline.functions.values import ceil_div, finite_or_null, floor_div, is_finite
from liftline.operators.joins import fill_missing_keys
from liftline.operators.ranking import Ranking, with_tiles
from liftline.operators.scores import deduplicate_scores
from liftline.runtime import materialize
from liftline.settings import Roles

QUARTILES = (1, 2, 3, 4)


def _quartile(rank: Column, n: Column) -> Column:
    return F.greatest(F.lit(1), ceil_div(4 * (rank - 1), n - 1)).cast("int")


def _quartile_end_ranks(n: Column) -> list[Column]:
    return [floor_div(quartile * (n - 1), 4) + 1 for quartile in QUARTILES[:-1]]


def with_quartiles(
    df: DataFrame, values: Mapping[str, Column], tie_breaker: str
) -> DataFrame:
    """Add a quartile column for each named expression in ``values``. Null values get a null quartile."""
    return with_tiles(df, values, tie_breaker, _quartile_end_ranks)


def feature_quartiles(
    units: DataFrame, roles: Roles = Roles(), keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the unit id, ``keep_cols``, and each feature replaced by its quartile among the finite values."""
    values = {feature: finite_or_null(feature) for feature in roles.features}
    return with_quartiles(
        units.select(roles.unit_id, *keep_cols, *roles.features), values, roles.unit_id
    )


def quartile_uplift(units: DataFrame, roles: Roles = Roles()) -> DataFrame:
    """Compute the per-arm rates and uplift for every outcome, feature and quartile of valid ``units``."""
    indicators = arm_indicators(*roles.flags)
    ranking = Ranking.of_columns(
        units.withColumns(indicators), roles.features, roles.unit_id, list(indicators)
    )
    counts = ranking.tiles(_quartile).withColumnsRenamed(
        {"name": "feature", "tile": "quartile"}
    )

    def build_outcome_row(outcome: str) -> Column:
        arms = ArmCounts.of(outcome)
        return F.struct(
            F.lit(outcome).alias("outcome"),
            "feature",
            "quartile",
            "n_treated",
            "n_control",
            arms.rate_treated.alias("rate_treated"),
            arms.rate_control.alias("rate_control"),
            arms.uplift.alias("uplift"),
        )

    filled_counts = fill_missing_keys(
        counts, ["n_treated", "n_control"], feature=roles.features, quartile=QUARTILES
    )
    return filled_counts.select(
        F.inline(F.array(*map(build_outcome_row, roles.outcomes)))
    )


def quartile_alignment(
    scores: DataFrame, units: DataFrame, roles: Roles = Roles()
) -> DataFrame:
    """Compare the mean predicted effect with the uplift observed in the same units, per model, feature and quartile.

    Quartiles are computed over all valid ``units``, scored or not, so they match ``quartile_uplift``.
    """
    flags = [roles.treatment, roles.outcome]
    finite_scores = deduplicate_scores(scores.where(is_finite("tau_hat")), roles)
    scored = finite_scores.join(feature_quartiles(units, roles, flags), roles.unit_id)
    observed_uplift = ArmCounts.of(roles.outcome).uplift.alias("observed_uplift")
    return (
        scored.unpivot(
            ["model", "tau_hat", *flags], list(roles.features), "feature", "quartile"
        )
        .groupBy("model", "feature", "quartile")
        .agg(
            F.count("*").alias("n_scored"),
            F.avg("tau_hat").alias("mean_tau"),
            *arm_counts(*flags),
        )
        .select("model", "feature", "quartile", "n_scored", "mean_tau", observed_uplift)
    )


def persuadable_segments(predictions: DataFrame, roles: Roles = Roles()) -> DataFrame:
    """Compute observed rates by quartile of predicted baseline (``mu0``) and of predicted effect (``mu1 - mu0``).

    In the standard uplift segments, "persuadables" have a high effect. "Sure things" have a high baseline and "lost
    causes" a low one, both with little effect.
    """
    units = materialize(
        predictions.where(is_finite("mu0", "mu1")).select(
            roles.unit_id,
            roles.treatment,
            roles.outcome,
            "mu0",
            (F.col("mu1") - F.col("mu0")).alias("effect"),
        )
    )
    dimensions = {"baseline_quartile": F.col("mu0"), "effect_quartile": F.col("effect")}
    arms = ArmCounts.of(roles.outcome)
    return (
        with_quartiles(units, dimensions, roles.unit_id)
        .groupBy(*dimensions)
        .agg(
            F.avg("effect").alias("mean_effect"),
            *arm_counts(roles.treatment, roles.outcome),
        )
        .select(
            *dimensions,
            "n_treated",
            "n_control",
            "mean_effect",
            arms.rate_treated.alias("rate_treated"),
            arms.rate_control.alias("rate_control"),
            arms.uplift.alias("observed_uplift"),
        )
    )
