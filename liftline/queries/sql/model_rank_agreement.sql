-- Spearman's correlation and list overlap for each pair of models.
WITH finite AS (SELECT DISTINCT * FROM uplift_scores WHERE isfinite(tau_hat)),
places AS (
    SELECT a.model AS model_a, b.model AS model_b, a.tau_hat AS score_a, b.tau_hat AS score_b,
        row_number() OVER (PARTITION BY a.model, b.model ORDER BY a.tau_hat DESC, unit_id) AS place_a,
        row_number() OVER (PARTITION BY a.model, b.model ORDER BY b.tau_hat DESC, unit_id) AS place_b
    FROM finite AS a JOIN finite AS b USING (unit_id) WHERE a.model < b.model
),
ranks AS (
    SELECT *, avg(place_a) OVER (PARTITION BY model_a, model_b, score_a) AS rank_a,
        avg(place_b) OVER (PARTITION BY model_a, model_b, score_b) AS rank_b
    FROM places
)
SELECT model_a, model_b, count(*) AS n_shared,
    if(min(score_a) < max(score_a) AND min(score_b) < max(score_b), corr(rank_a, rank_b), NULL) AS spearman,
    count(*) FILTER (place_a <= 555 AND place_b <= 555) AS n_both_lists
FROM ranks GROUP BY model_a, model_b
