-- Size, share and flag rates of each cohort's usable units.
WITH usable AS (
    SELECT * FROM trial_units
    WHERE isfinite(COLUMNS('^f[0-9]+$')) AND treatment IN (0, 1) AND visit IN (0, 1) AND conversion IN (0, 1)
)
SELECT cohort, count(unit_id) AS n, count(unit_id) / greatest((SELECT count(*) FROM usable), 1) AS share,
    coalesce(avg(treatment), 0) AS treatment_rate, coalesce(avg(visit), 0) AS visit_rate,
    coalesce(avg(conversion), 0) AS conversion_rate
FROM (SELECT unnest(['train', 'val', 'test']) AS cohort) LEFT JOIN usable USING (cohort)
GROUP BY cohort
