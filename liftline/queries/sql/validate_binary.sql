-- The values other than 0 and 1 in each flag.
WITH flags AS (
    SELECT unit_id, column_name, value
    FROM trial_units UNPIVOT INCLUDE NULLS (value FOR column_name IN (treatment, visit, conversion))
)
SELECT column_name, count(*) FILTER (value = 0) AS n_zero, count(*) FILTER (value = 1) AS n_one,
    count(unit_id) - count(value) AS n_null, count(*) FILTER (value NOT IN (0, 1)) AS n_other,
    coalesce(array_to_string(list_sort(list(DISTINCT value) FILTER (value NOT IN (0, 1))), ','), '') AS other_values,
    n_null + n_other = 0 AS passed
FROM (SELECT unnest(['treatment', 'visit', 'conversion']) AS column_name) LEFT JOIN flags USING (column_name)
GROUP BY column_name
