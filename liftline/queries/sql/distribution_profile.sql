-- Moments and exact quartiles of each feature in each arm.
WITH arm_values AS (
    SELECT feature, treatment, value
    FROM trial_units UNPIVOT (value FOR feature IN (f0, f1, f2, f3, f4, f5, f6, f7, f8, f9, f10, f11))
    WHERE isfinite(value) AND treatment IN (0, 1)
)
SELECT feature, treatment, count(*) AS n, avg(value) AS mean, stddev_samp(value) AS stddev, min(value) AS min_value,
    quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75,
    max(value) AS max_value
FROM arm_values GROUP BY feature, treatment
