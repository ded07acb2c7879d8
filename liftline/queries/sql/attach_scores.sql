-- How each model's scores line up with the test units.
WITH test_units AS (SELECT unit_id, true AS is_test FROM trial_units WHERE cohort = 'test'),
counts AS (
    SELECT model, count(*) AS n_rows, count(*) - count(DISTINCT unit_id) AS n_copies,
        count(DISTINCT unit_id) FILTER (is_test) AS n_matched,
        count(DISTINCT unit_id) FILTER (is_test IS NULL) AS n_foreign,
        (SELECT count(*) FROM test_units) - count(DISTINCT unit_id) FILTER (is_test) AS n_missing,
        count(DISTINCT unit_id) FILTER (is_test AND isfinite(tau_hat) IS NOT TRUE) AS n_not_finite
    FROM uplift_scores LEFT JOIN test_units USING (unit_id) GROUP BY model
)
SELECT *, n_copies = 0 AND n_foreign = 0 AND n_missing = 0 AS aligned FROM counts
