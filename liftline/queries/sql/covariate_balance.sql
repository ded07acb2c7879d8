-- Differences between the arms in each feature's mean, variance and distribution.
WITH arm_values AS (
    SELECT feature, treatment, value
    FROM trial_units UNPIVOT (value FOR feature IN (f0, f1, f2, f3, f4, f5, f6, f7, f8, f9, f10, f11))
    WHERE isfinite(value) AND treatment IN (0, 1)
),
moments AS (
    SELECT feature, treatment, count(*) AS n, avg(value) AS mean, var_samp(value) AS variance
    FROM arm_values GROUP BY feature, treatment
),
gaps AS (
    SELECT feature,
        sum(treatment) OVER up_to_value / nullif(sum(treatment) OVER whole, 0)
            - sum(1 - treatment) OVER up_to_value / nullif(sum(1 - treatment) OVER whole, 0) AS gap
    FROM arm_values
    WINDOW whole AS (PARTITION BY feature), up_to_value AS (PARTITION BY feature ORDER BY value)
)
SELECT feature, coalesce(t.n, 0) AS n_treated, coalesce(c.n, 0) AS n_control,
    (t.mean - c.mean) / nullif(sqrt((t.variance + c.variance) / 2), 0) AS std_mean_diff,
    t.variance / nullif(c.variance, 0) AS variance_ratio, ks_distance
FROM (SELECT 'f' || unnest(range(12)) AS feature)
LEFT JOIN (SELECT * FROM moments WHERE treatment = 1) AS t USING (feature)
LEFT JOIN (SELECT * FROM moments WHERE treatment = 0) AS c USING (feature)
LEFT JOIN (SELECT feature, max(abs(gap)) AS ks_distance FROM gaps GROUP BY feature) USING (feature)
