-- The average effect on each outcome, overall and per cohort.
WITH outcomes AS (
    SELECT unnest(['all', cohort]) AS scope, outcome, treatment, value
    FROM trial_units UNPIVOT (value FOR outcome IN (visit, conversion))
    WHERE treatment IN (0, 1) AND value IN (0, 1)
),
cells AS (
    SELECT scope, unnest(['visit', 'conversion']) AS outcome
    FROM (SELECT unnest(['all', 'train', 'val', 'test']) AS scope)
),
arms AS (
    SELECT scope, outcome,
        count(*) FILTER (treatment = 1) AS n_treated, count(*) FILTER (treatment = 0) AS n_control,
        avg(value) FILTER (treatment = 1) AS rate_treated, avg(value) FILTER (treatment = 0) AS rate_control
    FROM cells LEFT JOIN outcomes USING (scope, outcome) GROUP BY scope, outcome
)
SELECT *, rate_treated - rate_control AS ate,
    sqrt(rate_treated * (1 - rate_treated) / n_treated + rate_control * (1 - rate_control) / n_control) AS std_error
FROM arms
