-- Size and flag rates, overall and per arm.
SELECT segment, count(unit_id) AS n,
    avg(treatment) AS treatment_rate, avg(visit) AS visit_rate, avg(conversion) AS conversion_rate
FROM (VALUES ('overall', NULL), ('treated', 1), ('control', 0)) AS segments(segment, arm)
LEFT JOIN trial_units ON arm IS NULL OR arm = treatment
GROUP BY segment
