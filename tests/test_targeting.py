from __future__ import annotations

import math

import pytest

from liftline import Policy
from liftline.operators import frontier, targeting
from liftline.runtime import literal_table


@pytest.fixture
def scores(spark):
    """Return scores for prospects with positive (1), zero (2), negative (3), null (4) and infinite (5) CATE."""
    rows = [
        (1, 0.5, 0.6, 0.1),
        (2, 0.0, 0.9, 0.2),
        (3, -0.25, math.nan, 0.9),
        (4, None, 1.0, 1.0),
        (5, math.inf, 1.0, 1.0),
    ]
    return literal_table(
        spark, rows, "prospect_id long, cate double, p_response double, lottery double"
    )


def test_charges_full_budget_and_returns_null_roi_for_zero_cost(scores):
    policies = [
        Policy(0.5, cost_per_contact=1),
        Policy(10, cost_per_contact=1),
        Policy(10, cost_per_contact=1),
    ]
    result_df = targeting.strategy_returns(scores, policies, {"cate": "cate"}).orderBy(
        "budget"
    )
    assert result_df.select(
        "n_targeted", "n_selected", "total_cost", "roi"
    ).collect() == [
        (0, 0, 0.0, None),
        (10, 3, 10.0, -0.975),
    ]


def test_invalid_budgets_include_rejection_reason(tables):
    invalid_df = frontier.get_invalid_budgets(tables.read("campaigns")).select(
        "campaign_id", "reason"
    )
    assert dict(invalid_df.collect()) == {
        4: "bad_budget",
        6: "bad_cost",
        7: "bad_budget",
        50: "bad_cost",
    }


def test_breakeven_count_includes_all_scores_tied_at_cost(spark):
    scores_df = spark.range(3000).selectExpr(
        "id AS prospect_id", "if(id < 2000, 0.1D, 0D) AS cate"
    )
    prices_df = literal_table(
        spark,
        [(1, 0.1, 1.0)],
        "scenario_id int, cost_per_contact double, value_per_outcome double",
    )
    assert frontier.find_optimal_budgets(scores_df, prices_df).select(
        "n_best", "n_breakeven"
    ).collect() == [(0, 2000)]


def test_contact_count_uses_binary_floating_point():
    assert (Policy().n_targeted, Policy(0.3, cost_per_contact=0.1).n_targeted) == (
        55_555,
        2,
    )


@pytest.mark.parametrize(
    ("budget", "cost"), [(10, 0), (10, -1), (10, math.nan), (-1, 1), (math.inf, 1)]
)
def test_policy_rejects_invalid_budget_or_cost(budget, cost):
    with pytest.raises(ValueError, match="must be finite"):
        Policy(budget, cost)
