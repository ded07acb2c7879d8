-- Four estimates of the average effect on visits.
WITH units AS (
    SELECT treatment AS t, visit AS y, p_treated AS p, mu0, mu1
    FROM base_predictions JOIN trial_units USING (unit_id)
    WHERE isfinite(mu0) AND isfinite(mu1) AND p > 0 AND p < 1 AND treatment IN (0, 1) AND visit IN (0, 1)
)
SELECT unnest(['difference', 'weighted', 'doubly_robust', 'residual']) AS estimator, count(*) AS n,
    unnest([
        avg(y) FILTER (t = 1) - avg(y) FILTER (t = 0),
        avg(t * y / p - (1 - t) * y / (1 - p)),
        avg(mu1 - mu0 + t * (y - mu1) / p - (1 - t) * (y - mu0) / (1 - p)),
        sum((t - p) * (y - p * mu1 - (1 - p) * mu0)) / sum((t - p) * (t - p))
    ]) AS estimate
FROM units
