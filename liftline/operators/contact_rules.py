"""Profit-maximising contact rules, learned as exact depth-2 policy trees (Athey and Wager 2021).

Profit is additive over units, so the search only needs a 2D histogram of totals for each pair of features.
A single aggregation builds the histograms, and their size depends only on the number of features.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from liftline.functions.values import ceil_div
from liftline.operators.ranking import Ranking
from liftline.runtime import literal_table
from liftline.settings import Roles

N_BINS = 20
_LEAF_SCHEMA = """
    value_per_outcome double, leaf_no int, root_feature string, root_threshold double,
    next_feature string, next_threshold double
"""


class RuleLeaf(NamedTuple):
    """A policy tree leaf, numbered 4 (left-left) to 7 (right-right). Values at or below a threshold go left."""

    value_per_outcome: float
    leaf_no: int
    root_feature: str
    root_threshold: float
    next_feature: str
    next_threshold: float

    def holds(self) -> Column:
        root_branch = F.col(self.root_feature) > self.root_threshold
        next_branch = F.col(self.next_feature) > self.next_threshold
        return 4 + 2 * root_branch.cast("int") + next_branch.cast("int") == self.leaf_no


def _compute_split_thresholds(train: DataFrame, roles: Roles) -> list[list[float]]:
    ranking = Ranking.of_columns(train, roles.features, roles.unit_id)
    quantiles = ranking.at(
        lambda n: [ceil_div(step * n, N_BINS) for step in range(1, N_BINS)]
    ).collect()
    return [
        sorted(row["value"] for row in quantiles if row["name"] == feature)
        for feature in roles.features
    ]


def _build_pairwise_histograms(
    train: DataFrame, effect: Column, thresholds: list[list[float]], roles: Roles
) -> np.ndarray:
    """Return unit counts and effect sums indexed by (first feature, first bin, second feature, second bin)."""

    def assign_bin(feature: str, edges: list[float]) -> Column:
        return F.size(F.filter(F.lit(edges), lambda edge: edge < F.col(feature)))

    n_features = len(roles.features)
    bins = F.array(*map(assign_bin, roles.features, thresholds))
    pairs = F.array(
        *(
            F.struct(*map(F.lit, pair))
            for pair in combinations_with_replacement(range(n_features), 2)
        )
    )
    bin_totals = (
        train.select(bins.alias("bins"), effect.alias("effect"))
        .select("*", F.inline(pairs).alias("first", "second"))
        .groupBy("first", F.get("bins", "first"), "second", F.get("bins", "second"))
        .agg(F.count("*"), F.sum("effect"))
    )
    *indices, n, effects = (
        column.to_numpy() for column in bin_totals.toArrow().columns
    )
    histograms = np.zeros((n_features, N_BINS, n_features, N_BINS, 2))
    histograms[tuple(indices)] = histograms[tuple(indices[2:] + indices[:2])] = (
        np.column_stack([n, effects])
    )
    return histograms


def _find_best_splits(profits: np.ndarray) -> list[tuple[int, int]]:
    """Return the optimal (feature index, threshold index) for the root, its left child and its right child."""
    cumulative = profits.cumsum(axis=1).cumsum(axis=3)
    branches = np.stack(
        [cumulative[:, :-1], cumulative[:, -1:] - cumulative[:, :-1]], axis=2
    )
    gains = np.maximum(branches[..., :-1], 0) + np.maximum(
        branches[..., -1:] - branches[..., :-1], 0
    )
    gains = gains.reshape(len(profits) * (N_BINS - 1), 2, -1)
    root = gains.max(axis=2).sum(axis=1).argmax()
    return [
        divmod(int(split_index), N_BINS - 1)
        for split_index in (root, *gains[root].argmax(axis=1))
    ]


def _assign_leaves(df: DataFrame, leaves: Iterable[RuleLeaf]) -> DataFrame:
    """Return one row per input row and rule with its leaf, omitting pairs with a null feature on the decision path."""
    matches = (
        F.when(
            leaf.holds(), F.struct(F.lit(leaf.value_per_outcome), F.lit(leaf.leaf_no))
        )
        for leaf in leaves
    )
    match_array = F.array(*matches).cast(
        "array<struct<value_per_outcome: double, leaf_no: int>>"
    )
    return df.select("*", F.inline(F.array_compact(match_array)))


def learn_contact_rules(
    train: DataFrame,
    holdout: DataFrame,
    cost_per_contact: float,
    outcome_values: Sequence[float],
    roles: Roles = Roles(),
) -> DataFrame:
    """Fit a rule on ``train`` per outcome value and return its four leaves with train and holdout counts and profit.

    Candidate thresholds are each feature's quantiles in 5% steps. ``contact`` is true for leaves with a positive
    training profit, and ``rule_profit`` is the sum over those leaves. Both inputs must contain only valid units.
    The result is empty if ``train`` is missing an arm.
    """
    treated_share = train.agg(F.avg(roles.treatment)).first()[0]
    leaves = []
    effect = F.lit(0.0)
    if treated_share not in (None, 0, 1):
        effect = (
            F.col(roles.outcome)
            * (F.col(roles.treatment) - treated_share)
            / (treated_share * (1 - treated_share))
        )
        thresholds = _compute_split_thresholds(train, roles)
        histograms = _build_pairwise_histograms(train, effect, thresholds, roles)
        for value in sorted(set(map(float, outcome_values))):
            best_splits = _find_best_splits(histograms @ [-cost_per_contact, value])
            root, *children = (
                (roles.features[feature], thresholds[feature][index])
                for feature, index in best_splits
            )
            leaves += [
                RuleLeaf(value, leaf_no, *root, *children[leaf_no // 2 - 2])
                for leaf_no in range(4, 8)
            ]

    units = train.withColumn("_fitted", F.lit(True)).unionByName(
        holdout.withColumn("_fitted", F.lit(False))
    )
    keys = ["value_per_outcome", "leaf_no"]
    profit = F.col("value_per_outcome") * effect - cost_per_contact
    cohort_filters = {"train": F.col("_fitted"), "holdout": ~F.col("_fitted")}
    counts = (
        F.count_if(in_cohort).alias(f"n_{name}")
        for name, in_cohort in cohort_filters.items()
    )
    profits = (
        F.sum(F.when(in_cohort, profit)).alias(f"{name}_profit")
        for name, in_cohort in cohort_filters.items()
    )
    leaf_stats = _assign_leaves(units, leaves).groupBy(*keys).agg(*counts, *profits)
    rule_profit = F.sum(F.greatest("train_profit", F.lit(0.0))).over(
        Window.partitionBy("value_per_outcome")
    )
    rules = (
        literal_table(train.sparkSession, leaves, _LEAF_SCHEMA)
        .join(leaf_stats, keys, "left")
        .fillna(0)
    )
    return rules.withColumns(
        {"contact": F.col("train_profit") > 0, "rule_profit": rule_profit}
    )


def apply_contact_rules(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Return one row per input row and stored rule, with ``value_per_outcome``, ``leaf_no`` and a ``contact`` flag."""
    assignments = _assign_leaves(
        df, (RuleLeaf(*leaf) for leaf in rules.select(*RuleLeaf._fields).collect())
    )
    return assignments.join(
        rules.select("value_per_outcome", "leaf_no", "contact"),
        ["value_per_outcome", "leaf_no"],
    )
