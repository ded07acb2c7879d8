-- Each skewed feature's train distribution per arm, raw and transformed.
WITH usable AS (
    SELECT * FROM trial_units
    WHERE isfinite(COLUMNS('^f[0-9]+$')) AND treatment IN (0, 1) AND visit IN (0, 1) AND conversion IN (0, 1)
),
raw AS (
    SELECT feature, treatment, value, min(value) OVER (PARTITION BY feature) AS lowest
    FROM usable UNPIVOT (value FOR feature IN (f1, f3, f4, f5, f7, f8, f9, f10, f11))
    WHERE cohort = 'train'
),
stages AS (
    SELECT feature, treatment, unnest(['raw', 'transformed']) AS stage,
        unnest([value, ln(1 + value + if(lowest <= 0, abs(lowest) + 1, 0))]) AS value
    FROM raw
),
centred AS (SELECT *, value - avg(value) OVER (PARTITION BY feature, treatment, stage) AS deviation FROM stages)
SELECT feature, treatment, stage, count(*) AS n, avg(value) AS mean, min(value) AS min_value,
    quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75,
    max(value) AS max_value,
    CASE WHEN min(value) < max(value) THEN avg(deviation ^ 3) / avg(deviation ^ 2) ^ 1.5 END AS skewness
FROM centred GROUP BY feature, treatment, stage
