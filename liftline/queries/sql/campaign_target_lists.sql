-- The prospects that each campaign's own budget pays for.
SELECT prospect_id, campaign_id,
    row_number() OVER (PARTITION BY campaign_id ORDER BY cate DESC, prospect_id) AS list_rank,
    cate, list_rank * cost_per_contact AS spend_so_far
FROM (SELECT DISTINCT prospect_id, campaign_id FROM prospects)
JOIN prospect_scores USING (prospect_id)
JOIN campaigns USING (campaign_id)
WHERE isfinite(cate) AND isfinite(budget) AND budget >= 0 AND isfinite(cost_per_contact) AND cost_per_contact > 0
QUALIFY list_rank <= floor(budget / cost_per_contact)
