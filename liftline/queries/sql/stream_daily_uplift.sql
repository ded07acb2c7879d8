-- Each campaign's daily and cumulative visit effect.
WITH days AS (
    SELECT campaign_id, make_timestamp(epoch_us(assigned_at))::DATE AS assigned_day,
        sum(treatment)::BIGINT AS n_treated, sum(1 - treatment)::BIGINT AS n_control,
        sum(treatment * visit)::BIGINT AS visits_treated, sum((1 - treatment) * visit)::BIGINT AS visits_control
    FROM trial_units
    WHERE campaign_id IS NOT NULL AND assigned_at IS NOT NULL AND treatment IN (0, 1) AND visit IN (0, 1)
    GROUP BY ALL
)
SELECT *, visits_treated / nullif(n_treated, 0) - visits_control / nullif(n_control, 0) AS daily_ate,
    sum(visits_treated) OVER so_far / nullif(sum(n_treated) OVER so_far, 0)
        - sum(visits_control) OVER so_far / nullif(sum(n_control) OVER so_far, 0) AS cumulative_ate
FROM days WINDOW so_far AS (PARTITION BY campaign_id ORDER BY assigned_day)
