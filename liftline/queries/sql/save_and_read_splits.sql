-- The usable validation units.
WITH usable AS (
    SELECT * FROM trial_units
    WHERE isfinite(COLUMNS('^f[0-9]+$')) AND treatment IN (0, 1) AND visit IN (0, 1) AND conversion IN (0, 1)
)
SELECT unit_id, f0, f1, f2, f3, f4, f5, f6, f7, f8, f9, f10, f11, treatment, visit, conversion
FROM usable WHERE cohort = 'val'
