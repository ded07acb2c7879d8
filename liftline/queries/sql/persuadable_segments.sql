-- Observed rates by quartile of predicted baseline and of predicted effect.
WITH units AS (
    SELECT unit_id, treatment, visit, mu0, mu1 - mu0 AS effect, count(*) OVER () AS n
    FROM base_predictions JOIN trial_units USING (unit_id)
    WHERE isfinite(mu0) AND isfinite(mu1) AND treatment IN (0, 1) AND visit IN (0, 1)
),
grid AS (
    SELECT *,
        greatest(1, ceil(4 * (row_number() OVER by_baseline - 1) / greatest(n - 1, 1)))::INT AS baseline_quartile,
        greatest(1, ceil(4 * (row_number() OVER by_effect - 1) / greatest(n - 1, 1)))::INT AS effect_quartile
    FROM units
    WINDOW by_baseline AS (ORDER BY mu0, unit_id), by_effect AS (ORDER BY effect, unit_id)
)
SELECT baseline_quartile, effect_quartile,
    count(*) FILTER (treatment = 1) AS n_treated, count(*) FILTER (treatment = 0) AS n_control,
    avg(effect) AS mean_effect,
    avg(visit) FILTER (treatment = 1) AS rate_treated, avg(visit) FILTER (treatment = 0) AS rate_control,
    rate_treated - rate_control AS observed_uplift
FROM grid GROUP BY baseline_quartile, effect_quartile
