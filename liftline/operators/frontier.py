"""Returns from uplift-based targeting at each budget level, computed for a table of planning scenarios."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from liftline.functions.money import budget_problem, contacts_paid_for, returns
from liftline.functions.values import any_of, descending_sort_key, is_finite
from liftline.operators.joins import broadcast_if_small
from liftline.operators.ranking import Ranking
from liftline.operators.sketches import sketch_quantiles
from liftline.operators.slabs import RangeBuckets
from liftline.operators.targeting import candidates
from liftline.runtime import materialize

# Predicate on (list size, cumulative uplift, CATE of the last row) that is true while a target list is acceptable.
StopRule = Callable[[Column, Column, Column], Column]


def _find_cutoff_buckets(
    ranking: Ranking, scenarios: DataFrame, rules: Mapping[str, StopRule]
) -> DataFrame:
    """Find the bucket (``slab``) in which each ``rule`` first fails per scenario, or the last one if it never does.

    ``rank`` and ``running_cate`` describe the target list that ends just before that bucket.
    """
    bucket_end = F.struct(
        "slab",
        F.col("offset").alias("rank"),
        F.col("before_cate").alias("running_cate"),
        (F.col("offset") + F.col("size")).alias("length"),
        (F.col("before_cate") + F.col("slab_cate")).alias("uplift"),
        (-F.col("last_key")).alias("cate"),
    )
    # An ungrouped ranking has at most MAX_SLABS buckets, so they fit in one array.
    bucket_ends = ranking.slabs.agg(F.sort_array(F.collect_list(bucket_end))).scalar()

    def find_bucket(name: str, rule: StopRule) -> Column:
        n_accepted = F.size(
            F.filter(
                "ends", lambda end: rule(end["length"], end["uplift"], end["cate"])
            )
        )
        return F.struct(
            F.lit(name).alias("rule"),
            F.get("ends", F.least(n_accepted, F.size("ends") - 1)).alias("end"),
        )

    return (
        scenarios.withColumn("ends", bucket_ends)
        .select(
            *scenarios.columns,
            F.inline(
                F.array(*(find_bucket(name, rule) for name, rule in rules.items()))
            ),
        )
        .select(*scenarios.columns, "rule", "end.slab", "end.rank", "end.running_cate")
    )


def _with_max_list_sizes(
    scores: DataFrame, scenarios: DataFrame, rules: Mapping[str, StopRule], key: str
) -> DataFrame:
    """Add ``n_<rule>`` and ``uplift_<rule>`` to each scenario, for the longest top-N list that each rule accepts.

    Rules must be monotonic: a rule that rejects a list must reject all longer ones. Each scenario can then use the
    bucket boundaries to find the bucket in which its rule first fails, and join only to the rows of that bucket.
    """
    ranking = Ranking(
        candidates(scores).select(key, "cate"),
        descending_sort_key("cate"),
        key,
        sums=["cate"],
    )
    cutoff_buckets = materialize(_find_cutoff_buckets(ranking, scenarios, rules))
    bucket_rows = ranking.rows_of(
        ranking.slabs.join(cutoff_buckets, "slab", "left_semi")
    )
    target_lists = bucket_rows.join(
        broadcast_if_small(cutoff_buckets.drop("rank", "running_cate")), "slab"
    )

    rule = F.col("rule")
    rank = F.col("rank")
    uplift = F.col("running_cate")
    is_accepted = any_of(
        (rule == name) & predicate(rank, uplift, F.col("cate"))
        for name, predicate in rules.items()
    )
    agg_exprs = []
    for name in rules:
        list_size = F.when(rule == name, rank)
        agg_exprs.append(F.zeroifnull(F.max(list_size)).alias(f"n_{name}"))
        agg_exprs.append(
            F.zeroifnull(F.max_by(uplift, list_size)).alias(f"uplift_{name}")
        )
    accepted_lists = cutoff_buckets.unionByName(
        target_lists.where(is_accepted).select(*cutoff_buckets.columns)
    )
    return accepted_lists.groupBy(*scenarios.columns).agg(*agg_exprs)


def get_invalid_budgets(plans: DataFrame) -> DataFrame:
    """Return the scenarios or campaigns that fail budget validation, each with a ``reason``."""
    return plans.withColumn("reason", budget_problem()).where(
        F.col("reason").isNotNull()
    )


def budget_frontier(
    scores: DataFrame, scenarios: DataFrame, key: str = "prospect_id"
) -> DataFrame:
    """Compute the incremental outcomes, their value, the return and the breakeven price for each valid scenario."""
    valid_scenarios = scenarios.where(budget_problem().isNull()).select(
        "scenario_id",
        "cost_per_contact",
        "value_per_outcome",
        contacts_paid_for().alias("n_targeted"),
    )
    target_lists = _with_max_list_sizes(
        scores,
        valid_scenarios,
        {"selected": lambda size, *_: size <= F.col("n_targeted")},
        key,
    )
    return_metrics = returns(F.col("n_targeted"), F.col("uplift"))
    return (
        target_lists.withColumnRenamed("uplift_selected", "uplift")
        .withColumns(return_metrics)
        .select("scenario_id", "n_targeted", "n_selected", "uplift", *return_metrics)
    )


def find_optimal_budgets(
    scores: DataFrame, scenarios: DataFrame, key: str = "prospect_id"
) -> DataFrame:
    """Find the profit-maximizing and breakeven list sizes for each pair of positive contact cost and outcome value.

    Profit peaks at ``n_best``, the last contact with a positive marginal profit. Total profit stays non-negative up
    to ``n_breakeven``. Each pair is reported under its lowest scenario id.
    """
    cost = F.col("cost_per_contact")
    value = F.col("value_per_outcome")
    cost_value_pairs = (
        scenarios.where(is_finite(cost, value) & (cost > 0) & (value > 0))
        .groupBy(cost, value)
        .agg(F.min("scenario_id").alias("scenario_id"))
    )
    rules: dict[str, StopRule] = {
        "best": lambda size, uplift, last_cate: last_cate * value > cost,
        # The first condition keeps rounding error in the sum from truncating a list where every contact breaks even.
        "breakeven": lambda size, uplift, last_cate: (last_cate * value >= cost)
        | (uplift * value >= size * cost),
    }
    spend = F.col("n_best") * cost
    return _with_max_list_sizes(scores, cost_value_pairs, rules, key).select(
        "scenario_id",
        cost,
        value,
        "n_best",
        spend.alias("best_spend"),
        (F.col("uplift_best") * value - spend).alias("best_profit"),
        "n_breakeven",
    )


def score_cutoffs(
    scores: DataFrame, scenarios: DataFrame, rank_error: float = 0.002
) -> DataFrame:
    """Compute a ``cutoff`` per valid scenario such that contacting everyone strictly above it stays within budget.

    Cutoffs come from a quantile sketch, so apart from ties at most ``rank_error`` of all candidates are excluded
    unnecessarily. The count above each cutoff is exact, so the budget is never exceeded. The cutoff is null when the
    budget covers all candidates.
    """
    effects = candidates(scores).select("cate")
    n_steps = math.ceil(2 / rank_error)
    sketch = sketch_quantiles(
        effects,
        "cate",
        (),
        [step / n_steps for step in range(n_steps + 1)],
        rank_error / 2,
    )
    bands = (
        RangeBuckets(sketch.first()["quantiles"] or [])
        .label(effects, "band", "cate")
        .groupBy("band")
        .agg(
            F.max("cate").alias("highest"),
            F.count("*").alias("size"),
            F.sum("cate").alias("cate"),
        )
    )

    # This window has only one row per sketch step. A cutoff at a band's maximum selects exactly the bands above it.
    higher_bands = Window.orderBy(F.desc("band")).rowsBetween(
        Window.unboundedPreceding, -1
    )

    def build_rule(cutoff: Column, n_contacted: Column, uplift: Column) -> Column:
        fields = {
            "n_contacted": F.zeroifnull(n_contacted),
            "uplift": F.zeroifnull(uplift),
            "cutoff": cutoff,
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    cutoffs = bands.withColumn(
        "rule",
        build_rule(
            F.col("highest"),
            F.sum("size").over(higher_bands),
            F.sum("cate").over(higher_bands),
        ),
    )
    contact_all_rule = build_rule(
        F.lit(None).cast("double"), F.sum("size"), F.sum("cate")
    )
    rules = cutoffs.agg(
        F.concat(F.collect_list("rule"), F.array(contact_all_rule))
    ).scalar()
    affordable_rules = F.filter(
        "rules", lambda rule: rule["n_contacted"] <= F.col("n_affordable")
    )
    return (
        scenarios.where(budget_problem().isNull())
        .withColumns({"rules": rules, "n_affordable": contacts_paid_for()})
        .withColumns(
            {
                "n": F.array_max("rules")["n_contacted"],
                "best": F.array_max(affordable_rules),
            }
        )
        .select(
            "scenario_id",
            "n",
            "n_affordable",
            "best.cutoff",
            "best.n_contacted",
            "best.uplift",
        )
    )
