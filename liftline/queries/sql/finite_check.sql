-- Null, NaN and infinite values per cohort and feature.
SELECT cohort, feature, count(*) AS n, count(*) - count(value) AS n_null,
    count(*) FILTER (isnan(value)) AS n_nan, count(*) FILTER (isinf(value)) AS n_infinite,
    feature IN ('f1', 'f3', 'f4', 'f5', 'f7', 'f8', 'f9', 'f10', 'f11') AS skewed,
    skewed AND n_null + n_nan + n_infinite > 0 AS blocks_transform
FROM trial_units UNPIVOT INCLUDE NULLS (value FOR feature IN (f0, f1, f2, f3, f4, f5, f6, f7, f8, f9, f10, f11))
GROUP BY cohort, feature
