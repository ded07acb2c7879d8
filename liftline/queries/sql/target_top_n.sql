-- Each strategy's contact list for a budget of 10,000 at 0.18 a contact.
WITH ranked AS (
    SELECT strategy, prospect_id, cate,
        row_number() OVER (
            PARTITION BY strategy ORDER BY if(isnan(score), NULL, score) DESC NULLS LAST, prospect_id
        ) AS list_rank
    FROM (
        SELECT prospect_id, cate, unnest(['cate', 'propensity', 'random']) AS strategy,
            unnest([cate, p_response, lottery]) AS score
        FROM prospect_scores WHERE isfinite(cate)
    )
)
SELECT strategy, prospect_id, list_rank, cate FROM ranked WHERE list_rank <= 55555
