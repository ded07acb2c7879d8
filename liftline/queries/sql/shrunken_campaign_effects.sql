-- Campaign effects drawn towards their common effect, with the spread between campaigns estimated by moments.
WITH arms AS (
    SELECT campaign_id, count(*) FILTER (treatment = 1) AS n_treated, count(*) FILTER (treatment = 0) AS n_control,
        avg(visit) FILTER (treatment = 1) - avg(visit) FILTER (treatment = 0) AS effect, sum(visit) AS visits
    FROM trial_units
    WHERE treatment IN (0, 1) AND visit IN (0, 1) AND campaign_id IS NOT NULL
    GROUP BY campaign_id
    HAVING effect IS NOT NULL
), pooled AS (
    SELECT *, sum(visits) OVER () / sum(n_treated + n_control) OVER () AS rate FROM arms
), noisy AS (
    SELECT *, nullif(rate * (1 - rate), 0) * (1 / n_treated + 1 / n_control) AS noise FROM pooled
), centred AS (
    SELECT *, effect - sum(effect / noise) OVER () / sum(1 / noise) OVER () AS deviation FROM noisy
), spread AS (
    SELECT *, CASE WHEN count(noise) OVER () < 2 THEN 0 ELSE greatest(0,
        (sum(deviation ** 2 / noise) OVER () - count(*) OVER () + 1)
            / (sum(1 / noise) OVER () - sum(1 / noise ** 2) OVER () / sum(1 / noise) OVER ())) END AS signal
    FROM centred
)
SELECT campaign_id, n_treated, n_control, effect,
    coalesce(sum(effect / (noise + signal)) OVER () / sum(1 / (noise + signal)) OVER (), 0) AS common_effect,
    sqrt(signal) AS between_sd, coalesce(signal / (noise + signal), 0) AS own_weight,
    own_weight * effect + (1 - own_weight) * common_effect AS shrunken_effect
FROM spread
