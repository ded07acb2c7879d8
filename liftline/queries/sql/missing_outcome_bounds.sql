-- Each effect among the known outcomes, and with the unknown ones set against and in favour of the treatment.
WITH outcomes AS (
    SELECT treatment, outcome, CASE WHEN value IN (0, 1) THEN value END AS known
    FROM trial_units UNPIVOT INCLUDE NULLS (value FOR outcome IN (visit, conversion))
    WHERE treatment IN (0, 1)
)
SELECT outcome, count(*) FILTER (treatment = 1) AS n_treated, count(*) FILTER (treatment = 0) AS n_control,
    count(*) FILTER (treatment = 1 AND known IS NULL) AS missing_treated,
    count(*) FILTER (treatment = 0 AND known IS NULL) AS missing_control,
    avg(known) FILTER (treatment = 1) - avg(known) FILTER (treatment = 0) AS effect,
    avg(coalesce(known, 0)) FILTER (treatment = 1) - avg(coalesce(known, 1)) FILTER (treatment = 0) AS low,
    avg(coalesce(known, 1)) FILTER (treatment = 1) - avg(coalesce(known, 0)) FILTER (treatment = 0) AS high
FROM outcomes
GROUP BY outcome
