-- The population stability index of each feature, from train units to prospects.
WITH samples AS (
    SELECT is_new, feature, value FROM (
        SELECT false AS is_new, * FROM trial_units WHERE cohort = 'train'
        UNION ALL BY NAME
        SELECT DISTINCT true AS is_new, * FROM prospects
    ) UNPIVOT (value FOR feature IN (f0, f1, f2, f3, f4, f5, f6, f7, f8, f9, f10, f11))
    WHERE isfinite(value)
),
edges AS (
    SELECT feature, sorted[1] AS lowest, sorted[-1] AS highest,
        list_distinct([sorted[(step * len(sorted) + 9) // 10] FOR step IN range(1, 10)]) AS inner_edges
    FROM (SELECT feature, list(value ORDER BY value) AS sorted FROM samples WHERE NOT is_new GROUP BY feature)
),
bins AS (
    SELECT feature, len([edge FOR edge IN inner_edges IF edge < value]) AS bin,
        count(*) FILTER (NOT is_new) AS known, count(*) FILTER (is_new) AS fresh,
        count(*) FILTER (value < lowest) AS below, count(*) FILTER (value > highest) AS above
    FROM samples JOIN edges USING (feature) GROUP BY ALL
),
shares AS (
    SELECT *, greatest(known / sum(known) OVER whole, 0.0001) AS a,
        greatest(fresh / nullif(sum(fresh) OVER whole, 0), 0.0001) AS b
    FROM bins WINDOW whole AS (PARTITION BY feature)
)
SELECT feature, sum(known)::BIGINT AS n_train, sum(fresh)::BIGINT AS n_prospects,
    sum((b - a) * ln(b / a)) AS stability_index, sum(below)::BIGINT AS n_below, sum(above)::BIGINT AS n_above
FROM shares GROUP BY feature HAVING sum(fresh) > 0
