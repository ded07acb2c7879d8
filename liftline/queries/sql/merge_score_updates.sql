-- The winning version of each prospect that is not withdrawn.
WITH winners AS (
    SELECT * FROM (
        SELECT *, NULL::BIGINT AS update_id, false AS withdrawn FROM prospect_scores
        UNION ALL BY NAME
        SELECT * FROM score_updates
    )
    QUALIFY row_number() OVER (PARTITION BY prospect_id ORDER BY scored_at DESC, update_id DESC NULLS LAST) = 1
)
SELECT prospect_id, scored_at, cate, p_response, lottery, update_id FROM winners WHERE NOT withdrawn
