-- Per model, the treated arm's regression of visit on the estimate minus the control arm's.
WITH scored AS (
    SELECT DISTINCT model, unit_id, tau_hat, treatment, visit
    FROM uplift_scores JOIN trial_units USING (unit_id)
    WHERE treatment IN (0, 1) AND visit IN (0, 1) AND isfinite(tau_hat)
),
lines AS (
    SELECT model, treatment, covar_pop(visit, tau_hat) / var_pop(tau_hat) AS slope,
        avg(visit) - slope * avg(tau_hat) AS intercept, count(*) * var_pop(tau_hat) AS spread
    FROM scored GROUP BY model, treatment HAVING min(tau_hat) < max(tau_hat)
),
fits AS (
    SELECT model, treatment, slope, intercept,
        sum((visit - intercept - slope * tau_hat) ** 2) / nullif(count(*) - 2, 0) / spread AS variance
    FROM scored JOIN lines USING (model, treatment)
    GROUP BY model, treatment, slope, intercept, spread
)
SELECT model, n, treated.intercept - control.intercept AS intercept, treated.slope - control.slope AS slope,
    sqrt(treated.variance + control.variance) AS slope_std_error
FROM (SELECT model, count(*) AS n FROM scored GROUP BY model)
LEFT JOIN (FROM fits WHERE treatment = 1) AS treated USING (model)
LEFT JOIN (FROM fits WHERE treatment = 0) AS control USING (model)
