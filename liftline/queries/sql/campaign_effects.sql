-- Each campaign's effects and the z-score of its treated count.
WITH arms AS (
    SELECT campaign_id, count(*) AS n,
        count(*) FILTER (treatment = 1) AS n_treated, count(*) FILTER (treatment = 0) AS n_control,
        avg(visit) FILTER (treatment = 1) AS rate_treated, avg(visit) FILTER (treatment = 0) AS rate_control,
        avg(conversion) FILTER (treatment = 1) - avg(conversion) FILTER (treatment = 0) AS conversion_ate
    FROM trial_units
    WHERE campaign_id IS NOT NULL AND treatment IN (0, 1) AND visit IN (0, 1) AND conversion IN (0, 1)
    GROUP BY campaign_id
),
plans AS (SELECT campaign_id, campaign_name, planned_treated_share AS p FROM campaigns)
SELECT campaign_id, campaign_name, n_treated, n_control, rate_treated - rate_control AS visit_ate, conversion_ate,
    sqrt(rate_treated * (1 - rate_treated) / n_treated + rate_control * (1 - rate_control) / n_control)
        AS visit_std_error,
    CASE WHEN p > 0 AND p < 1 THEN (n_treated - n * p) / sqrt(n * p * (1 - p)) END AS ratio_z
FROM arms LEFT JOIN plans USING (campaign_id)
