-- Each model's mean estimate against the observed effect.
WITH scored AS (
    SELECT DISTINCT model, unit_id, tau_hat, treatment, visit
    FROM uplift_scores JOIN trial_units USING (unit_id)
    WHERE treatment IN (0, 1) AND visit IN (0, 1) AND isfinite(tau_hat)
)
SELECT model, count(*) AS n, avg(tau_hat) AS mean_tau, min(tau_hat) AS min_tau, max(tau_hat) AS max_tau,
    avg(visit) FILTER (treatment = 1) - avg(visit) FILTER (treatment = 0) AS empirical_ate,
    mean_tau - empirical_ate AS bias
FROM scored GROUP BY model
