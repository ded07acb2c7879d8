-- The shift of each skewed feature, and the later values that fall out of range.
WITH usable AS (
    SELECT * FROM trial_units
    WHERE isfinite(COLUMNS('^f[0-9]+$')) AND treatment IN (0, 1) AND visit IN (0, 1) AND conversion IN (0, 1)
),
unit_values AS (SELECT * FROM usable UNPIVOT (value FOR feature IN (f1, f3, f4, f5, f7, f8, f9, f10, f11))),
prospect_values AS (
    SELECT DISTINCT prospect_id, feature, value
    FROM prospects UNPIVOT (value FOR feature IN (f1, f3, f4, f5, f7, f8, f9, f10, f11))
    WHERE isfinite(value)
),
shifts AS (
    SELECT feature, min(value) AS train_min, count(*) FILTER (value <= 0) AS n_non_positive,
        if(min(value) <= 0, abs(min(value)) + 1, 0) AS shift
    FROM (SELECT unnest(['f1', 'f3', 'f4', 'f5', 'f7', 'f8', 'f9', 'f10', 'f11']) AS feature)
    LEFT JOIN (SELECT * FROM unit_values WHERE cohort = 'train') USING (feature)
    GROUP BY feature
)
SELECT *,
    (SELECT count(*) FROM unit_values WHERE feature = s.feature AND cohort <> 'train' AND value + shift <= -1)
        AS n_out_holdout,
    (SELECT count(*) FROM prospect_values WHERE feature = s.feature AND value + shift <= -1) AS n_out_prospects
FROM shifts AS s
