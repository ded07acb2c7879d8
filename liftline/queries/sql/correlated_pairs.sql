-- The feature pairs whose correlation is at least 0.5 in either direction.
WITH finite_values AS (
    SELECT unit_id, feature, value
    FROM trial_units UNPIVOT (value FOR feature IN (f0, f1, f2, f3, f4, f5, f6, f7, f8, f9, f10, f11))
    WHERE isfinite(value)
),
pairs AS (
    SELECT a.feature AS feature_a, b.feature AS feature_b, count(*) AS n,
        if(min(a.value) < max(a.value) AND min(b.value) < max(b.value), corr(a.value, b.value), NULL) AS r
    FROM finite_values AS a JOIN finite_values AS b USING (unit_id)
    GROUP BY a.feature, b.feature
)
SELECT feature_a, feature_b, r, if(r > 0, 'positive', 'negative') AS direction
FROM pairs WHERE feature_a[2:]::INT < feature_b[2:]::INT AND abs(r) >= 0.5 - 1e-12
