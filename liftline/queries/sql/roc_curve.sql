-- Every point of the ROC curve of the propensity.
WITH units AS (
    SELECT p_treated AS threshold, treatment FROM base_predictions JOIN trial_units USING (unit_id)
    WHERE isfinite(p_treated) AND treatment IN (0, 1)
),
points AS (
    SELECT dense_rank() OVER down AS point_no, threshold,
        (sum(treatment) OVER down)::BIGINT AS true_positives, (sum(1 - treatment) OVER down)::BIGINT AS false_positives
    FROM units WINDOW down AS (ORDER BY threshold DESC)
    UNION
    SELECT 0, NULL, 0, 0
)
SELECT *, true_positives / nullif(max(true_positives) OVER (), 0) AS tpr,
    false_positives / nullif(max(false_positives) OVER (), 0) AS fpr
FROM points
