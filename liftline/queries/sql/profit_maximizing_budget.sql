-- The most profitable and the longest paying list for each cost and value.
WITH ranked AS (
    SELECT cate, row_number() OVER down AS place, sum(cate) OVER down AS running
    FROM prospect_scores WHERE isfinite(cate)
    WINDOW down AS (ORDER BY cate DESC, prospect_id)
),
prices AS (
    SELECT min(scenario_id) AS scenario_id, cost_per_contact, value_per_outcome
    FROM budget_scenarios WHERE cost_per_contact > 0 AND value_per_outcome > 0 GROUP BY ALL
),
best AS (
    SELECT prices.*, count(cate) AS n_best, coalesce(sum(cate), 0) AS uplift
    FROM prices LEFT JOIN ranked ON cate * value_per_outcome > cost_per_contact GROUP BY ALL
)
SELECT scenario_id, cost_per_contact, value_per_outcome, n_best, n_best * cost_per_contact AS best_spend,
    uplift * value_per_outcome - best_spend AS best_profit,
    (SELECT coalesce(max(place), 0) FROM ranked WHERE running * value_per_outcome >= place * cost_per_contact)
        AS n_breakeven
FROM best
