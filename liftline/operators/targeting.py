"""Select the top-ranked prospects under a budget constraint.

A *strategy* is a score to rank by. Every strategy's selection is evaluated with the effect estimate ``cate``,
so only rows with a finite ``cate`` are candidates. Ties are broken by lowest id; null and NaN scores rank last.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from liftline.functions.money import (
    POLICY_COLUMNS,
    budget_problem,
    contacts_paid_for,
    each_policy,
    returns,
)
from liftline.functions.values import descending_sort_key, is_finite
from liftline.operators.joins import lookup_join, fill_missing_keys
from liftline.operators.ranking import Ranking, with_tiles
from liftline.runtime import materialize
from liftline.settings import Policy

# Maps each strategy name to the score column it ranks by.
STRATEGIES = {"cate": "cate", "propensity": "p_response", "random": "lottery"}
# ROI is compared at this precision, so that floating-point error cannot affect the ranking.
ROI_DECIMALS = 9


def candidates(scores: DataFrame) -> DataFrame:
    """Return the rows eligible for targeting: those with a finite effect estimate."""
    return scores.where(is_finite("cate"))


def get_unscored_rows(scores: DataFrame) -> DataFrame:
    """Return the rows whose effect estimate is null or not finite."""
    return scores.where(F.col("cate").isNull() | ~is_finite("cate"))


def _depths(policies: Sequence[Policy]) -> list[int]:
    return sorted({policy.n_targeted for policy in policies})


def _rank_strategies(
    scores: DataFrame, strategies: Mapping[str, str], key: str
) -> Ranking:
    entries = (
        F.struct(F.lit(name).alias("strategy"), F.col(score_col).alias("score"))
        for name, score_col in strategies.items()
    )
    strategy_scores = candidates(scores).select(
        key, "cate", F.inline(F.array(*entries))
    )
    return Ranking(
        strategy_scores,
        descending_sort_key("score"),
        key,
        by=["strategy"],
        sums=["cate"],
    )


def contact_lists(
    scores: DataFrame,
    policy: Policy,
    strategies: Mapping[str, str] = STRATEGIES,
    key: str = "prospect_id",
) -> DataFrame:
    """Return each strategy's top candidates within the budget, with their ``list_rank``."""
    selected = _rank_strategies(scores, strategies, key).top(policy.n_targeted)
    return selected.select("strategy", key, F.col("rank").alias("list_rank"), "cate")


def strategy_returns(
    scores: DataFrame,
    policies: Sequence[Policy],
    strategies: Mapping[str, str] = STRATEGIES,
    key: str = "prospect_id",
) -> DataFrame:
    """Compute the budgeted and selected contact counts, total ``uplift`` and financial returns per policy and strategy.

    ``roi_rank`` orders the strategies within a policy. A single candidate ranking is reused for all policies.
    """
    depths = _depths(policies)
    totals = _rank_strategies(scores, strategies, key).prefixes(depths)
    roi_window = Window.partitionBy(*POLICY_COLUMNS).orderBy(
        F.round("roi", ROI_DECIMALS).desc(), "strategy"
    )
    return (
        fill_missing_keys(
            totals, ["size", "cate"], strategy=list(strategies), depth=depths
        )
        .select("*", each_policy(policies))
        .where(F.col("depth") == F.col("n_targeted"))
        .withColumnsRenamed({"size": "n_selected", "cate": "uplift"})
        .select(*POLICY_COLUMNS, "strategy", "n_targeted", "n_selected", "uplift")
        .withColumns(returns(F.col("n_targeted"), F.col("uplift")))
        .withColumn("roi_rank", F.row_number().over(roi_window))
    )


def campaign_lists(
    scored: DataFrame, campaigns: DataFrame, key: str = "prospect_id"
) -> DataFrame:
    """Return each campaign's top candidates within its budget, skipping campaigns with an invalid budget or cost."""
    valid_campaigns = campaigns.where(budget_problem().isNull()).select(
        "campaign_id", "cost_per_contact", contacts_paid_for().alias("n_targeted")
    )
    eligible = lookup_join(
        materialize(candidates(scored).select(key, "campaign_id", "cate")),
        valid_campaigns,
        "campaign_id",
    )
    ranking = Ranking(
        eligible, descending_sort_key("cate"), key, by=["campaign_id", "n_targeted"]
    )
    cumulative_spend = F.col("rank") * F.col("cost_per_contact")
    return ranking.top(F.col("n_targeted")).select(
        key,
        "campaign_id",
        F.col("rank").alias("list_rank"),
        "cate",
        cumulative_spend.alias("spend_so_far"),
    )


def _with_min_list_sizes(
    df: DataFrame, scores: Mapping[str, Column], policies: Sequence[Policy], key: str
) -> DataFrame:
    """Add a column per named score with the smallest policy list size that includes the row, or null if none does."""
    depths = _depths(policies)
    sort_keys = {name: descending_sort_key(score) for name, score in scores.items()}
    tiled = with_tiles(df, sort_keys, key, lambda _: [F.lit(depth) for depth in depths])
    return tiled.withColumns(
        {name: F.try_element_at(F.lit(depths), name) for name in scores}
    )


def _drop_outcome_values(policies: Sequence[Policy]) -> list[Policy]:
    """Return the policies without their outcome values, for reports that do not use them."""
    return [Policy(policy.budget, policy.cost_per_contact) for policy in policies]


def value_tier_returns(
    scored: DataFrame, policies: Sequence[Policy], key: str = "prospect_id"
) -> DataFrame:
    """Target by expected value (``cate`` times the candidate's ``outcome_value``) and report returns per value tier."""
    tier = F.col("outcome_value")
    eligible = materialize(
        candidates(scored).where(is_finite(tier) & (tier > 0)).select(key, tier, "cate")
    )
    totals = (
        _with_min_list_sizes(
            eligible, {"enters_at": F.col("cate") * tier}, policies, key
        )
        .groupBy(tier, "enters_at")
        .agg(F.count("*").alias("n"), F.sum("cate").alias("cate"))
    )
    is_selected = F.col("enters_at") <= F.col("n_targeted")
    value = F.col("uplift") * tier
    spend = F.col("n_selected") * F.col("cost_per_contact")
    return (
        totals.select("*", each_policy(_drop_outcome_values(policies)))
        .groupBy("budget", "cost_per_contact", tier)
        .agg(
            F.sum("n").alias("n_candidates"),
            F.sum(F.when(is_selected, F.col("n"))).alias("n_selected"),
            F.sum(F.when(is_selected, F.col("cate"))).alias("uplift"),
        )
        .where(F.col("n_selected") > 0)
        .withColumns(
            {"value_gained": value, "spend": spend, "roi": (value - spend) / spend}
        )
    )


def cannibalization(
    scores: DataFrame, policies: Sequence[Policy], key: str = "prospect_id"
) -> DataFrame:
    """Compute the overlap between the effect-based and response-based contact lists for each policy.

    The ``propensity_only`` segment is what response-based targeting wastes on people who would respond anyway.
    """
    list_scores = {"effect_list": F.col("cate"), "response_list": F.col("p_response")}
    totals = (
        _with_min_list_sizes(
            scores.where(is_finite("cate", "p_response")), list_scores, policies, key
        )
        .groupBy(*list_scores)
        .agg(
            F.count("*").alias("n"),
            F.sum("cate").alias("uplift"),
            F.sum("p_response").alias("expected_responses"),
        )
    )
    in_effect_list, in_response_list = (
        F.col(name) <= F.col("n_targeted") for name in list_scores
    )
    segment = (
        F.when(in_effect_list & in_response_list, "both")
        .when(in_effect_list, "cate_only")
        .when(in_response_list, "propensity_only")
        .otherwise("neither")
    )
    return (
        totals.select("*", each_policy(_drop_outcome_values(policies)))
        .groupBy("budget", "cost_per_contact", segment.alias("segment"))
        .agg(
            *(F.sum(name).alias(name) for name in ("n", "uplift", "expected_responses"))
        )
    )
