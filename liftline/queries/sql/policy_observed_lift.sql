-- Promised against observed uplift of each model's selection under each budget.
WITH scored AS (
    SELECT DISTINCT model, unit_id, tau_hat, treatment, visit
    FROM uplift_scores JOIN trial_units USING (unit_id)
    WHERE treatment IN (0, 1) AND visit IN (0, 1) AND isfinite(tau_hat)
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY model ORDER BY tau_hat DESC, unit_id) AS place,
        count(*) OVER (PARTITION BY model) AS n
    FROM scored
),
budgets AS (
    SELECT budget, floor(budget / 0.18::DOUBLE)::BIGINT AS n_targeted FROM (VALUES (100), (1000), (10000)) AS b(budget)
)
SELECT model, budget, count(*) AS n_selected, count(*) FILTER (treatment = 1) AS n_treated,
    sum(tau_hat) AS predicted_uplift,
    (avg(visit) FILTER (treatment = 1) - avg(visit) FILTER (treatment = 0)) * count(*) AS observed_uplift,
    n_targeted * 0.18::DOUBLE AS total_cost, (observed_uplift - total_cost) / total_cost AS observed_roi
FROM ranked JOIN budgets ON place <= n_targeted
GROUP BY model, budget, n_targeted
