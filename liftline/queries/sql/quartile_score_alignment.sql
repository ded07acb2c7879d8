-- Mean estimate and observed uplift per model, feature and quartile.
WITH usable AS (
    SELECT * FROM trial_units
    WHERE isfinite(COLUMNS('^f[0-9]+$')) AND treatment IN (0, 1) AND visit IN (0, 1) AND conversion IN (0, 1)
),
quartiles AS (
    SELECT *, greatest(1, ceil(4 * (row_number() OVER by_value - 1) / greatest(n - 1, 1)))::INT AS quartile
    FROM (
        SELECT *, count(*) OVER (PARTITION BY feature) AS n
        FROM usable UNPIVOT (value FOR feature IN (f0, f1, f2, f3, f4, f5, f6, f7, f8, f9, f10, f11))
    )
    WINDOW by_value AS (PARTITION BY feature ORDER BY value, unit_id)
)
SELECT model, feature, quartile, count(*) AS n_scored, avg(tau_hat) AS mean_tau,
    avg(visit) FILTER (treatment = 1) - avg(visit) FILTER (treatment = 0) AS observed_uplift
FROM (SELECT DISTINCT * FROM uplift_scores WHERE isfinite(tau_hat)) JOIN quartiles USING (unit_id)
GROUP BY model, feature, quartile
