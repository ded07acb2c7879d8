-- The counting reports of each unit and outcome, and their delay.
WITH counted AS (
    SELECT * FROM (
        SELECT report_id, unit_id, occurred_at,
            translate(trim(outcome, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS outcome
        FROM late_outcomes
    ) JOIN trial_units USING (unit_id)
    WHERE outcome IN ('visit', 'conversion') AND occurred_at >= assigned_at
)
SELECT unit_id, outcome, treatment, count(DISTINCT report_id) AS n_reports, min(occurred_at) AS first_at,
    min(epoch_us(occurred_at) - epoch_us(assigned_at)) // 1000000 AS delay_seconds,
    bool_or(if(outcome = 'visit', visit, conversion) IS DISTINCT FROM 1) AS is_new
FROM counted WHERE treatment IN (0, 1) GROUP BY unit_id, outcome, treatment
