"""Join model scores to experiment units and evaluate them against observed outcomes.

Scores are in long format, one row per ``model`` and unit with the estimate in ``tau_hat``. Rows with the same model
and unit are treated as duplicates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftline.functions.arms import ArmCounts, arm_counts, arm_indicators
from liftline.functions.values import (
    ceil_div,
    descending_sort_key,
    is_binary,
    is_finite,
)
from liftline.operators.ranking import Ranking
from liftline.runtime import materialize
from liftline.settings import Roles


def deduplicate_scores(scores: DataFrame, roles: Roles = Roles()) -> DataFrame:
    """Keep one score per model and unit."""
    return scores.select("model", roles.unit_id, "tau_hat").dropDuplicates(
        ["model", roles.unit_id]
    )


def join_scores_to_units(
    scores: DataFrame,
    units: DataFrame,
    roles: Roles = Roles(),
    keep: Sequence[str] = (),
    how: str = "inner",
) -> DataFrame:
    """Join deduplicated scores to their units' treatment, outcome and ``keep`` columns, as input for evaluation.

    Only units whose treatment and outcome are 0 or 1 match. Duplicates are dropped first, so that even a heavily
    duplicated unit enters the join only once per model.
    """
    flags = [roles.treatment, roles.outcome]
    valid_units = units.where(is_binary(*flags)).select(roles.unit_id, *flags, *keep)
    return deduplicate_scores(scores, roles).join(valid_units, roles.unit_id, how)


def materialize_scored_units(
    scores: DataFrame,
    units: DataFrame,
    roles: Roles = Roles(),
    keep: Sequence[str] = (),
) -> DataFrame:
    """Materialize ``join_scores_to_units`` for evaluations that rank the scores and so scan them several times."""
    return materialize(join_scores_to_units(scores, units, roles, keep))


def rank_by_score(
    scored: DataFrame,
    roles: Roles,
    by: Sequence[str] = ("model",),
    sums: Sequence[str] = (),
) -> Ranking:
    """Rank units by descending ``tau_hat``, breaking ties by id, and sum the indicators that ``ArmCounts.of`` reads."""
    indicators = arm_indicators(roles.treatment, roles.outcome)
    return Ranking(
        scored.withColumns(indicators),
        descending_sort_key("tau_hat"),
        roles.unit_id,
        by=by,
        sums=[*indicators, *sums],
    )


def alignment_report(
    scores: DataFrame, expected: DataFrame, roles: Roles = Roles(), strict: bool = False
) -> DataFrame:
    """Report whether each model's scores match the ``expected`` units one-to-one. Raise on a mismatch if ``strict``."""
    score_counts = scores.groupBy("model", roles.unit_id).agg(
        F.count("*").alias("copies"),
        (F.count_if(is_finite("tau_hat")) == 0).alias("not_finite"),
    )
    is_matched = F.col("is_expected").isNotNull()
    report = (
        score_counts.join(
            expected.select(roles.unit_id, F.lit(True).alias("is_expected")),
            roles.unit_id,
            "left",
        )
        .groupBy("model")
        .agg(
            F.sum("copies").alias("n_rows"),
            F.sum(F.col("copies") - 1).alias("n_copies"),
            F.count_if(is_matched).alias("n_matched"),
            F.count_if(~is_matched).alias("n_foreign"),
            (expected.count() - F.count_if(is_matched)).alias("n_missing"),
            F.count_if(is_matched & F.col("not_finite")).alias("n_not_finite"),
        )
        .withColumn(
            "aligned", F.col("n_copies") + F.col("n_foreign") + F.col("n_missing") == 0
        )
    )
    if strict:
        report = materialize(report)
        misaligned = report.where(~F.col("aligned")).orderBy("model").collect()
        if misaligned:
            template = "{model} ({n_copies} repeated, {n_foreign} foreign, {n_missing} missing)"
            details = (template.format(**row.asDict()) for row in misaligned)
            raise ValueError(
                f"Scores do not line up with the units: {'; '.join(details)}"
            )
    return report


def calibration_table(scored: DataFrame, roles: Roles = Roles()) -> DataFrame:
    """Compare the mean of each model's finite estimates with the effect observed on the same units."""
    observed = ArmCounts.of(roles.outcome).uplift
    stats = {
        "n": F.count("*"),
        "mean_tau": F.avg("tau_hat"),
        "min_tau": F.min("tau_hat"),
        "max_tau": F.max("tau_hat"),
    }
    return (
        scored.where(is_finite("tau_hat"))
        .groupBy("model")
        .agg(
            *(value.alias(name) for name, value in stats.items()),
            *arm_counts(roles.treatment, roles.outcome),
        )
        .select(
            "model",
            *stats,
            observed.alias("empirical_ate"),
            (F.col("mean_tau") - observed).alias("bias"),
        )
    )


def calibration_slopes(scored: DataFrame, roles: Roles = Roles()) -> DataFrame:
    """Fit a calibration line per model that maps its finite estimates to observed effects.

    The line is the treated arm's regression of outcome on ``tau_hat`` minus the control arm's. A ``slope`` of 1 means
    that differences between estimates are well calibrated, a smaller one that they are overstated (as happens with
    class weights), and 0 that they are noise. The coefficients are null unless the estimates vary in both arms.
    """
    y, tau = F.col(roles.outcome), F.col("tau_hat")
    slope = F.when(F.min(tau) < F.max(tau), F.regr_slope(y, tau))
    residual_ss = F.greatest(
        F.lit(0.0), F.regr_syy(y, tau) - slope * F.regr_sxy(y, tau)
    )
    arm_fits = (
        scored.where(is_finite(tau))
        .groupBy("model", roles.treatment)
        .agg(
            F.count("*").alias("n"),
            (F.avg(y) - slope * F.avg(tau)).alias("intercept"),
            slope.alias("slope"),
            F.try_divide(residual_ss, (F.count("*") - 2) * F.regr_sxx(y, tau)).alias(
                "variance"
            ),
        )
    )

    def get_arm_stat(arm: int, name: str) -> Column:
        return F.max(
            F.when((F.col(roles.treatment) == arm) & F.isnotnull("slope"), F.col(name))
        )

    return arm_fits.groupBy("model").agg(
        F.sum("n").alias("n"),
        *(
            (get_arm_stat(1, name) - get_arm_stat(0, name)).alias(name)
            for name in ("intercept", "slope")
        ),
        F.sqrt(get_arm_stat(1, "variance") + get_arm_stat(0, "variance")).alias(
            "slope_std_error"
        ),
    )


def uplift_by_decile(scored: DataFrame, roles: Roles = Roles()) -> DataFrame:
    """Compare predicted and observed uplift per decile of each model's finite scores; decile 1 is the highest."""
    ranking = rank_by_score(scored.where(is_finite("tau_hat")), roles, sums=["tau_hat"])
    arms = ArmCounts.of(roles.outcome)
    return ranking.tiles(lambda rank, n: ceil_div(10 * rank, n)).select(
        "model",
        F.col("tile").cast("int").alias("decile"),
        "n_treated",
        "n_control",
        (F.col("tau_hat") / F.col("size")).alias("mean_tau"),
        arms.uplift.alias("observed_uplift"),
        arms.std_error.alias("std_error"),
    )
