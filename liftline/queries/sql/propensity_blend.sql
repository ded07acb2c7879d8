-- The two-model difference and the propensity-weighted blend.
SELECT unit_id, CASE WHEN isfinite(mu0) AND isfinite(mu1) THEN mu1 - mu0 END AS tau_difference,
    CASE WHEN isfinite(p_treated) AND isfinite(tau_control) AND isfinite(tau_treated)
        THEN p_treated * tau_control + (1 - p_treated) * tau_treated
    END AS tau_blend
FROM base_predictions
