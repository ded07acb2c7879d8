-- The return of each targeting strategy on each budget.
WITH ranked AS (
    SELECT strategy, prospect_id, cate,
        row_number() OVER (
            PARTITION BY strategy ORDER BY if(isnan(score), NULL, score) DESC NULLS LAST, prospect_id
        ) AS list_rank
    FROM (
        SELECT prospect_id, cate, unnest(['cate', 'propensity', 'random']) AS strategy,
            unnest([cate, p_response, lottery]) AS score
        FROM prospect_scores WHERE isfinite(cate)
    )
),
budgets AS (
    SELECT budget, floor(budget / 0.18::DOUBLE)::BIGINT AS n_targeted FROM (VALUES (100), (1000), (10000)) AS b(budget)
),
plans AS (SELECT *, unnest(['cate', 'propensity', 'random']) AS strategy FROM budgets),
results AS (
    SELECT budget, plans.strategy, n_targeted, count(cate) AS n_selected, coalesce(sum(cate), 0) AS total_value_gained,
        n_targeted * 0.18::DOUBLE AS total_cost, (total_value_gained - total_cost) / total_cost AS roi
    FROM plans LEFT JOIN ranked ON plans.strategy = ranked.strategy AND list_rank <= n_targeted
    GROUP BY budget, plans.strategy, n_targeted
)
SELECT *, row_number() OVER (PARTITION BY budget ORDER BY round(roi, 9) DESC, strategy)::INT AS roi_rank FROM results
