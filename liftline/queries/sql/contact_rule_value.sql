-- The doubly robust value of contacting every unit whose estimate pays for the contact.
WITH effects AS (
    SELECT unit_id,
        mu1 - mu0 + if(treatment = 1, (visit - mu1) / p_treated, (mu0 - visit) / (1 - p_treated)) AS effect
    FROM base_predictions JOIN trial_units USING (unit_id)
    WHERE treatment IN (0, 1) AND visit IN (0, 1) AND isfinite(mu0) AND isfinite(mu1)
        AND p_treated > 0 AND p_treated < 1
),
decisions AS (
    SELECT model, tau_hat, effect, unnest([1, 5]::DOUBLE[]) AS value_per_outcome
    FROM (SELECT DISTINCT * FROM uplift_scores WHERE isfinite(tau_hat)) JOIN effects USING (unit_id)
)
SELECT model, value_per_outcome, count(*) AS n, sum(contact)::BIGINT AS n_contacted,
    sum(contact * tau_hat) AS predicted_uplift, sum(contact * effect) AS estimated_uplift,
    sqrt(count(*) * var_samp(contact * effect)) AS std_error,
    estimated_uplift * value_per_outcome - n_contacted * 0.18::DOUBLE AS profit
FROM (SELECT *, (tau_hat * value_per_outcome > 0.18::DOUBLE)::INT AS contact FROM decisions)
GROUP BY model, value_per_outcome
