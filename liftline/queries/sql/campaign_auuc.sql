-- Each model's Qini area and rank within each campaign.
WITH scored AS (
    SELECT DISTINCT campaign_id, model, unit_id, tau_hat, treatment, visit
    FROM uplift_scores JOIN trial_units USING (unit_id)
    WHERE treatment IN (0, 1) AND visit IN (0, 1) AND campaign_id IS NOT NULL
),
ranked AS (
    SELECT *, count(*) OVER (PARTITION BY campaign_id, model) AS n,
        row_number() OVER (
            PARTITION BY campaign_id, model ORDER BY if(isnan(tau_hat), NULL, tau_hat) DESC NULLS LAST, unit_id
        ) AS place
    FROM scored
),
points AS (
    SELECT campaign_id, model, n, k, k * (n // 20) / n AS proportion,
        count(*) FILTER (covered AND treatment = 1) AS n_treated,
        count(*) FILTER (covered AND treatment = 0) AS n_control,
        avg(visit) FILTER (covered AND treatment = 1) - avg(visit) FILTER (covered AND treatment = 0) AS uplift
    FROM (SELECT *, place <= k * (n // 20) AS covered FROM (SELECT *, unnest(range(21)) AS k FROM ranked))
    GROUP BY campaign_id, model, n, k
),
gains AS (
    SELECT *, coalesce(last_value(uplift * n_treated IGNORE NULLS) OVER up_to_k, 0) AS gain
    FROM points
    WINDOW up_to_k AS (PARTITION BY campaign_id, model ORDER BY k)
),
curves AS (SELECT *, arg_max(gain, k) OVER (PARTITION BY campaign_id, model) AS final_gain FROM gains),
strips AS (
    SELECT *, (proportion - lag(proportion) OVER along) * (excess + lag(excess) OVER along) / 2 AS area
    FROM (SELECT *, gain - k / 20 * final_gain AS excess FROM curves)
    WINDOW along AS (PARTITION BY campaign_id, model ORDER BY k)
),
areas AS (SELECT campaign_id, model, n, final_gain, sum(area) AS auuc FROM strips GROUP BY ALL)
SELECT *, row_number() OVER (PARTITION BY campaign_id ORDER BY round(auuc, 6) DESC, model)::INT AS model_rank
FROM areas
