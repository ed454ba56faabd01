-- Post-mortem interval in hours, negatives clamped at zero.
WITH latest AS (
    SELECT * FROM donors
    QUALIFY row_number() OVER (PARTITION BY individual_id ORDER BY revised_at DESC) = 1
),
h AS (SELECT individual_id, study, CASE WHEN study = 'MSBB' THEN pmi / 60 ELSE pmi END AS p FROM latest)
SELECT individual_id, study, CASE WHEN p < 0 THEN 0.0 ELSE p END AS pmi_hours FROM h
