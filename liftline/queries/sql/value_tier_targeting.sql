-- Spend and return per value tier when ranking by expected money.
WITH ranked AS (
    SELECT outcome_value, cate, count(*) OVER (PARTITION BY outcome_value) AS n_candidates,
        row_number() OVER (ORDER BY cate * outcome_value DESC, prospect_id) AS place
    FROM (SELECT DISTINCT prospect_id, outcome_value FROM prospects) JOIN prospect_scores USING (prospect_id)
    WHERE isfinite(cate) AND isfinite(outcome_value) AND outcome_value > 0
),
budgets AS (
    SELECT budget, floor(budget / 0.18::DOUBLE)::BIGINT AS n_targeted FROM (VALUES (100), (1000), (10000)) AS b(budget)
)
SELECT budget, outcome_value, n_candidates, count(*) AS n_selected, sum(cate) AS uplift,
    uplift * outcome_value AS value_gained, n_selected * 0.18::DOUBLE AS spend, (value_gained - spend) / spend AS roi
FROM ranked JOIN budgets ON place <= n_targeted
GROUP BY budget, outcome_value, n_candidates
