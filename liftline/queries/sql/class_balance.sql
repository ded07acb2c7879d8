-- The count and percent of each value of each flag.
SELECT variable, value, count(*) AS n, 100 * count(*) / (SELECT count(*) FROM trial_units) AS percent
FROM trial_units UNPIVOT (value FOR variable IN (conversion, visit, treatment))
GROUP BY variable, value
