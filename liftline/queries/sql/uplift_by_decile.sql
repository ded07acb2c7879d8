-- Predicted and observed uplift in each tenth of each model's ranking.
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
deciles AS (
    SELECT model, ceil(10 * place / n)::INT AS decile, avg(tau_hat) AS mean_tau,
        count(*) FILTER (treatment = 1) AS n_treated, count(*) FILTER (treatment = 0) AS n_control,
        avg(visit) FILTER (treatment = 1) AS rate_treated, avg(visit) FILTER (treatment = 0) AS rate_control
    FROM ranked GROUP BY ALL
)
SELECT model, decile, n_treated, n_control, mean_tau, rate_treated - rate_control AS observed_uplift,
    sqrt(rate_treated * (1 - rate_treated) / n_treated + rate_control * (1 - rate_control) / n_control) AS std_error
FROM deciles
