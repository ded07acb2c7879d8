-- Each unit's flags once the reports that count are applied.
WITH counted AS (
    SELECT * FROM (
        SELECT report_id, unit_id, occurred_at,
            translate(trim(outcome, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS outcome
        FROM late_outcomes
    ) JOIN trial_units USING (unit_id)
    WHERE outcome IN ('visit', 'conversion') AND occurred_at >= assigned_at
),
per_unit AS (
    SELECT unit_id, count(DISTINCT report_id) AS reports,
        bool_or(outcome = 'visit') AS visited, bool_or(outcome = 'conversion') AS converted
    FROM counted GROUP BY unit_id
),
merged AS (
    SELECT *, if(visited, 1, visit) AS new_visit, if(converted, 1, conversion) AS new_conversion
    FROM trial_units LEFT JOIN per_unit USING (unit_id)
)
SELECT unit_id, treatment, new_visit AS visit, new_conversion AS conversion, coalesce(reports, 0) AS n_reports,
    new_visit IS DISTINCT FROM merged.visit OR new_conversion IS DISTINCT FROM merged.conversion AS changed
FROM merged
