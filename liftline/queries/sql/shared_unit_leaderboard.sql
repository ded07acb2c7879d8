-- Qini areas and ranks within panels of models, on the units that all models of the panel score.
WITH scored AS (
    SELECT DISTINCT model, unit_id, tau_hat, treatment, visit
    FROM uplift_scores JOIN trial_units USING (unit_id)
    WHERE treatment IN (0, 1) AND visit IN (0, 1) AND isfinite(tau_hat)
),
models AS (
    SELECT model, count(*) AS n_scored, row_number() OVER (ORDER BY count(*) DESC, model) AS place
    FROM scored GROUP BY model
),
panels AS (SELECT model, n_scored, unnest(range(place, (SELECT count(*) + 1 FROM models)))::INT AS n_models FROM models),
shared AS (FROM scored JOIN panels USING (model) QUALIFY count(*) OVER (PARTITION BY n_models, unit_id) = n_models),
ranked AS (
    SELECT *, count(*) OVER (PARTITION BY n_models, model) AS n, count(*) OVER so_far AS depth, coalesce(
        (avg(visit) FILTER (treatment = 1) OVER so_far - avg(visit) FILTER (treatment = 0) OVER so_far)
        * sum(treatment) OVER so_far, 0
    ) AS gain
    FROM shared
    WINDOW so_far AS (PARTITION BY n_models, model ORDER BY tau_hat DESC, unit_id)
),
areas AS (
    SELECT n_models, model, n, arg_max(gain, depth) FILTER (is_point) AS last_gain,
        (n // 100) / n * (sum(gain) FILTER (is_point) - 50.5 * last_gain) AS area
    FROM (SELECT *, n >= 100 AND depth % greatest(n // 100, 1) = 0 AND depth <= n - n % 100 AS is_point FROM ranked)
    GROUP BY n_models, model, n
)
SELECT n_models, model, n_scored, coalesce(n, 0) AS n_shared, coalesce(last_gain, 0) AS final_gain,
    coalesce(area, 0) AS auuc,
    row_number() OVER (PARTITION BY n_models ORDER BY round(auuc, 6) DESC, model)::INT AS model_rank
FROM panels LEFT JOIN areas USING (n_models, model)
