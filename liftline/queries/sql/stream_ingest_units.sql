-- Counts of units by cohort and validation status.
SELECT cohort,
    CASE
        WHEN (treatment IN (0, 1) AND visit IN (0, 1) AND conversion IN (0, 1)) IS NOT TRUE THEN 'bad_flag'
        WHEN len([x FOR x IN [f0, f1, f2, f3, f4, f5, f6, f7, f8, f9, f10, f11] IF isfinite(x)]) < 12
            THEN 'bad_feature'
        ELSE 'usable'
    END AS status,
    count(*) AS n, count(*) FILTER (treatment = 1) AS n_treated, count(*) FILTER (visit = 1) AS n_visits,
    count(*) FILTER (conversion = 1) AS n_conversions
FROM trial_units GROUP BY ALL
