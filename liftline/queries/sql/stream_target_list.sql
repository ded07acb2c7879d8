-- The contact list for a budget of 1,000 after all score updates.
WITH winners AS (
    SELECT * FROM (
        SELECT *, NULL::BIGINT AS update_id, false AS withdrawn FROM prospect_scores
        UNION ALL BY NAME
        SELECT * FROM score_updates
    )
    QUALIFY row_number() OVER (PARTITION BY prospect_id ORDER BY scored_at DESC, update_id DESC NULLS LAST) = 1
)
SELECT prospect_id, row_number() OVER (ORDER BY cate DESC, prospect_id) AS list_rank, cate, scored_at
FROM winners WHERE NOT withdrawn AND isfinite(cate)
QUALIFY list_rank <= 5555
