-- Each campaign's running visit effect in a 95% confidence sequence, tuned for an effect of 0.01.
WITH daily AS (
    SELECT campaign_id, make_timestamp(epoch_us(assigned_at))::DATE AS day, count(*) AS units,
        sum(treatment) AS treated, sum(visit) AS visits, sum(treatment * visit) AS treated_visits
    FROM trial_units
    WHERE treatment IN (0, 1) AND visit IN (0, 1) AND campaign_id IS NOT NULL AND assigned_at IS NOT NULL
    GROUP BY ALL
), running AS (
    SELECT campaign_id, day, (sum(units) OVER so_far)::BIGINT AS n, sum(treated) OVER so_far AS treated,
        sum(visits) OVER so_far AS visits, sum(treated_visits) OVER so_far AS treated_visits
    FROM daily
    WINDOW so_far AS (PARTITION BY campaign_id ORDER BY day)
), margins AS (
    SELECT *, treated_visits / nullif(treated, 0) - (visits - treated_visits) / nullif(n - treated, 0) AS effect,
        (visits + 1) / (n + 2) AS rate, rate * (1 - rate) * n / nullif(treated * (n - treated), 0) AS noise,
        sqrt(noise * (noise + 1e-4) / 1e-4 * (ln((noise + 1e-4) / noise) - 2 * ln(0.05))) AS margin
    FROM running
)
SELECT campaign_id, day, n, effect, effect - margin AS low, effect + margin AS high,
    coalesce(bool_or(abs(effect) > margin) OVER (PARTITION BY campaign_id ORDER BY day), false) AS decided
FROM margins
