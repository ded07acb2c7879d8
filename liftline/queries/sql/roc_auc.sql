-- ROC areas by the rank-sum formula, with average ranks for ties.
WITH cases AS (
    SELECT unnest(['p_treated', 'mu1', 'mu0']) AS score_name, unnest([p_treated, mu1, mu0]) AS score,
        unnest([treatment, if(treatment = 1, visit, NULL), if(treatment = 0, visit, NULL)]) AS label
    FROM base_predictions JOIN trial_units USING (unit_id)
),
ranked AS (
    SELECT score_name, label,
        rank() OVER (PARTITION BY score_name ORDER BY score)
            + (count(*) OVER (PARTITION BY score_name, score) - 1) / 2 AS mid_rank
    FROM cases WHERE isfinite(score) AND label IN (0, 1)
)
SELECT score_name, count(*) FILTER (label = 1) AS n_positive, count(*) FILTER (label = 0) AS n_negative,
    (sum(mid_rank * label) - n_positive * (n_positive + 1) / 2) / nullif(n_positive * n_negative, 0) AS auc
FROM (SELECT unnest(['p_treated', 'mu1', 'mu0']) AS score_name) LEFT JOIN ranked USING (score_name)
GROUP BY score_name
