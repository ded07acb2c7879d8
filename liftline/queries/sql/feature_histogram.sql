-- Fifty fixed-width bins per feature, counted per arm.
WITH arm_values AS (
    SELECT feature, treatment, value
    FROM trial_units UNPIVOT (value FOR feature IN (f0, f1, f2, f3, f4, f5, f6, f7, f8, f9, f10, f11))
    WHERE isfinite(value) AND treatment IN (0, 1)
),
spans AS (SELECT feature, min(value) AS lo, max(value) AS hi FROM arm_values GROUP BY feature),
bins AS (
    SELECT feature, treatment,
        CASE WHEN hi = lo THEN 1 ELSE least(50, 1 + floor(50 * (value - lo) / (hi - lo))) END::INT AS bin,
        lo, (hi - lo) / 50 AS bin_width, count(*) AS n
    FROM arm_values JOIN spans USING (feature) GROUP BY ALL
)
SELECT *, n / sum(n) OVER (PARTITION BY feature, treatment) AS share FROM bins
