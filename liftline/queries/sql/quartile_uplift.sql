-- Observed uplift per outcome, feature and quartile.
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
),
cells AS (
    SELECT unnest(['visit', 'conversion']) AS outcome, 'f' || (number // 4) AS feature,
        (number % 4 + 1)::INT AS quartile
    FROM range(48) AS numbers(number)
),
outcomes AS (SELECT * FROM quartiles UNPIVOT (hit FOR outcome IN (visit, conversion)))
SELECT outcome, feature, quartile,
    count(*) FILTER (treatment = 1) AS n_treated, count(*) FILTER (treatment = 0) AS n_control,
    avg(hit) FILTER (treatment = 1) AS rate_treated, avg(hit) FILTER (treatment = 0) AS rate_control,
    rate_treated - rate_control AS uplift
FROM cells LEFT JOIN outcomes USING (outcome, feature, quartile)
GROUP BY outcome, feature, quartile
