-- The smallest leaf that expects a target number of positives.
WITH usable AS (
    SELECT * FROM trial_units
    WHERE isfinite(COLUMNS('^f[0-9]+$')) AND treatment IN (0, 1) AND visit IN (0, 1) AND conversion IN (0, 1)
),
rarity AS (
    SELECT unnest(['visit', 'conversion']) AS outcome, count(*) AS n,
        unnest([count(*) FILTER (visit = 1), count(*) FILTER (conversion = 1)]) AS n_positive
    FROM usable WHERE cohort = 'train'
)
SELECT outcome, target_positives, n, n_positive,
    (target_positives * n + n_positive - 1) // nullif(n_positive, 0) AS min_leaf_size,
    450 * n_positive / nullif(n, 0) AS expected_at_450
FROM (SELECT *, unnest([20, 30]) AS target_positives FROM rarity)
