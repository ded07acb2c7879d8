-- Each unit's equal-count quartile in each feature.
WITH quartiles AS (
    SELECT *, greatest(1, ceil(4 * (row_number() OVER by_value - 1) / greatest(n - 1, 1)))::INT AS quartile
    FROM (
        SELECT *, count(*) OVER (PARTITION BY feature) AS n
        FROM trial_units UNPIVOT (value FOR feature IN (f0, f1, f2, f3, f4, f5, f6, f7, f8, f9, f10, f11))
        WHERE isfinite(value)
    )
    WINDOW by_value AS (PARTITION BY feature ORDER BY value, unit_id)
)
SELECT unit_id,
    max(quartile) FILTER (feature = 'f0') AS q0, max(quartile) FILTER (feature = 'f1') AS q1,
    max(quartile) FILTER (feature = 'f2') AS q2, max(quartile) FILTER (feature = 'f3') AS q3,
    max(quartile) FILTER (feature = 'f4') AS q4, max(quartile) FILTER (feature = 'f5') AS q5,
    max(quartile) FILTER (feature = 'f6') AS q6, max(quartile) FILTER (feature = 'f7') AS q7,
    max(quartile) FILTER (feature = 'f8') AS q8, max(quartile) FILTER (feature = 'f9') AS q9,
    max(quartile) FILTER (feature = 'f10') AS q10, max(quartile) FILTER (feature = 'f11') AS q11
FROM trial_units LEFT JOIN quartiles USING (unit_id)
GROUP BY unit_id
