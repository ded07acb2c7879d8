-- The usable units with shifted and logged skewed features.
WITH usable AS (
    SELECT * FROM trial_units
    WHERE isfinite(COLUMNS('^f[0-9]+$')) AND treatment IN (0, 1) AND visit IN (0, 1) AND conversion IN (0, 1)
),
unit_values AS (SELECT * FROM usable UNPIVOT (value FOR feature IN (f1, f3, f4, f5, f7, f8, f9, f10, f11))),
shifts AS (
    SELECT feature, if(min(value) <= 0, abs(min(value)) + 1, 0) AS shift
    FROM unit_values WHERE cohort = 'train' GROUP BY feature
),
logged AS (
    SELECT unit_id, feature, ln(if(shifted > -1, 1 + shifted, NULL)) AS value
    FROM (SELECT *, value + coalesce(shift, 0) AS shifted FROM unit_values LEFT JOIN shifts USING (feature))
),
transformed AS (
    SELECT * FROM logged PIVOT (max(value) FOR feature IN ('f1', 'f3', 'f4', 'f5', 'f7', 'f8', 'f9', 'f10', 'f11'))
)
SELECT unit_id, cohort, f0, t.f1, f2, t.f3, t.f4, t.f5, f6, t.f7, t.f8, t.f9, t.f10, t.f11,
    treatment, visit, conversion
FROM usable JOIN transformed AS t USING (unit_id)
