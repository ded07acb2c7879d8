-- The residual moments and the effect in each leaf of the stored forest.
WITH RECURSIVE estimation_units AS (
    SELECT [f0, f1, f2, f3, f4, f5, f6, f7, f8, f9, f10, f11] AS x,
        treatment - p_treated AS t, visit - (p_treated * mu1 + (1 - p_treated) * mu0) AS y
    FROM trial_units JOIN base_predictions USING (unit_id)
    WHERE isfinite(COLUMNS('^f[0-9]+$')) AND treatment IN (0, 1) AND visit IN (0, 1)
        AND isfinite(p_treated) AND isfinite(mu0) AND isfinite(mu1)
),
unit_paths AS (
    SELECT t, y, x, unnest((SELECT list(DISTINCT tree_no) FROM forest_splits)) AS tree_no, 1::BIGINT AS node_no
    FROM estimation_units
    UNION ALL
    SELECT t, y, x, tree_no, 2 * node_no + (x[feature[2:]::INT + 1] > threshold)::INT
    FROM unit_paths JOIN forest_splits USING (tree_no, node_no)
),
leaves AS (
    SELECT tree_no, node_no, count(*) AS n, avg(t * y) AS mean_ty, avg(t * t) AS mean_tt
    FROM unit_paths ANTI JOIN forest_splits USING (tree_no, node_no)
    GROUP BY ALL
)
SELECT tree_no, node_no AS leaf_no, n, mean_ty, mean_tt, mean_ty / nullif(mean_tt, 0) AS effect FROM leaves
