-- The smallest visit effect each campaign could show at 5% significance and 80% power.
WITH arms AS (
    SELECT campaign_id, avg(visit) AS pooled_rate,
        count(*) FILTER (treatment = 1) AS n_treated, count(*) FILTER (treatment = 0) AS n_control
    FROM trial_units
    WHERE treatment IN (0, 1) AND visit IN (0, 1) AND campaign_id IS NOT NULL
    GROUP BY campaign_id
)
SELECT *,
    -- The normal quantiles at 0.975 and at 0.8.
    (1.959963984540054 + 0.8416212335729143)
        * sqrt(nullif(pooled_rate * (1 - pooled_rate), 0) * (1 / nullif(n_treated, 0) + 1 / nullif(n_control, 0)))
        AS detectable_effect,
    ceil((n_treated + n_control) * (detectable_effect / 0.01) ** 2)::BIGINT AS n_needed
FROM arms
