-- The overlap of the effect-based and the response-based list under each budget.
WITH ranked AS (
    SELECT cate, p_response, row_number() OVER (ORDER BY cate DESC, prospect_id) AS by_effect,
        row_number() OVER (ORDER BY p_response DESC, prospect_id) AS by_response
    FROM prospect_scores WHERE isfinite(cate) AND isfinite(p_response)
),
planned AS (
    SELECT *, floor(budget / 0.18::DOUBLE) AS n_targeted
    FROM (SELECT *, unnest([100, 1000, 10000]) AS budget FROM ranked)
)
SELECT budget,
    CASE
        WHEN by_effect <= n_targeted AND by_response <= n_targeted THEN 'both'
        WHEN by_effect <= n_targeted THEN 'cate_only'
        WHEN by_response <= n_targeted THEN 'propensity_only'
        ELSE 'neither'
    END AS segment,
    count(*) AS n, sum(cate) AS uplift, sum(p_response) AS expected_responses
FROM planned GROUP BY ALL
