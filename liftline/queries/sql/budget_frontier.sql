-- Uplift, return and breakeven price of each valid scenario.
WITH ranked AS (
    SELECT cate, row_number() OVER down AS place, sum(cate) OVER down AS running
    FROM prospect_scores WHERE isfinite(cate)
    WINDOW down AS (ORDER BY cate DESC, prospect_id)
),
plans AS (
    SELECT *, least(n_targeted, (SELECT count(*) FROM ranked)) AS n_selected
    FROM (
        SELECT *, floor(budget / cost_per_contact)::BIGINT AS n_targeted
        FROM budget_scenarios WHERE budget >= 0 AND cost_per_contact > 0
    )
)
SELECT scenario_id, n_targeted, n_selected, coalesce(running, 0) AS uplift,
    uplift * value_per_outcome AS total_value_gained, n_targeted * cost_per_contact AS total_cost,
    (total_value_gained - total_cost) / nullif(total_cost, 0) AS roi,
    CASE WHEN uplift > 0 THEN total_cost / uplift END AS breakeven
FROM plans LEFT JOIN ranked ON place = n_selected
