-- Each model's Qini curve and the random-targeting lines.
WITH scored AS (
    SELECT DISTINCT model, unit_id, tau_hat, treatment, visit
    FROM uplift_scores JOIN trial_units USING (unit_id)
    WHERE treatment IN (0, 1) AND visit IN (0, 1)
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
        avg(visit) FILTER (covered AND treatment = 1) - avg(visit) FILTER (covered AND treatment = 0) AS uplift
    FROM (SELECT *, place <= k * (n // 100) AS covered FROM (SELECT *, unnest(range(101)) AS k FROM ranked))
    GROUP BY model, n, k
),
gains AS (
    SELECT *, coalesce(last_value(uplift * n_treated IGNORE NULLS) OVER up_to_k, 0) AS gain
    FROM points
    WINDOW up_to_k AS (PARTITION BY model ORDER BY k)
),
curves AS (SELECT *, arg_max(gain, k) OVER (PARTITION BY model) AS final_gain FROM gains)
SELECT model, k::INT AS k, n_treated, n_control, proportion, gain, k / 100 * final_gain AS random_gain,
    proportion * (SELECT arg_min(final_gain, model) FROM curves) AS baseline_gain
FROM curves
