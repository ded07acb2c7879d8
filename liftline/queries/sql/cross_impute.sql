-- Each unit's effect, imputed from the other arm's prediction.
WITH units AS (
    SELECT unit_id, treatment, visit, if(treatment = 1, mu0, mu1) AS other_arm
    FROM base_predictions JOIN trial_units USING (unit_id)
    WHERE treatment IN (0, 1) AND visit IN (0, 1)
)
SELECT unit_id, treatment, visit, if(isfinite(other_arm), other_arm, NULL) AS counterfactual,
    if(treatment = 1, visit - counterfactual, counterfactual - visit) AS imputed_effect
FROM units
