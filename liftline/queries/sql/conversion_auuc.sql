-- Each model's Qini area on conversions.
WITH scored AS (
    SELECT DISTINCT model, unit_id, tau_hat, treatment, conversion
    FROM uplift_scores JOIN trial_units USING (unit_id)
    WHERE treatment IN (0, 1) AND conversion IN (0, 1)
),
ranked AS (
    SELECT *, count(*) OVER (PARTITION BY model) AS n,
        row_number() OVER (
            PARTITION BY model ORDER BY if(isnan(tau_hat), NULL, tau_hat) DESC NULLS LAST, unit_id
        ) AS place
    FROM scored
),
points AS (
    SELECT model, n, k, k * (n // 100) / n AS proportion,
        count(*) FILTER (covered AND treatment = 1) AS n_treated,
        count(*) FILTER (covered AND treatment = 0) AS n_control,
        avg(conversion) FILTER (covered AND treatment = 1)
            - avg(conversion) FILTER (covered AND treatment = 0) AS uplift
    FROM (SELECT *, place <= k * (n // 100) AS covered FROM (SELECT *, unnest(range(101)) AS k FROM ranked))
    GROUP BY model, n, k
),
gains AS (
    SELECT *, coalesce(last_value(uplift * n_treated IGNORE NULLS) OVER up_to_k, 0) AS gain
    FROM points
    WINDOW up_to_k AS (PARTITION BY model ORDER BY k)
),
curves AS (SELECT *, arg_max(gain, k) OVER (PARTITION BY model) AS final_gain FROM gains),
strips AS (
    SELECT *, (proportion - lag(proportion) OVER along) * (excess + lag(excess) OVER along) / 2 AS area
    FROM (SELECT *, gain - k / 100 * final_gain AS excess FROM curves)
    WINDOW along AS (PARTITION BY model ORDER BY k)
),
areas AS (SELECT model, n, final_gain, sum(area) AS auuc FROM strips GROUP BY ALL)
SELECT model, n, n_conversions, final_gain, auuc
FROM areas JOIN (SELECT model, sum(conversion)::BIGINT AS n_conversions FROM scored GROUP BY model) USING (model)
