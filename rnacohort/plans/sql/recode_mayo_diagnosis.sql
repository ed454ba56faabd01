-- MAYO diagnoses as short codes, unknown words kept.
WITH latest AS (
    SELECT * FROM donors
    QUALIFY row_number() OVER (PARTITION BY individual_id ORDER BY revised_at DESC) = 1
)
SELECT individual_id,
       CASE diagnosis WHEN 'Alzheimer Disease' THEN 'AD' WHEN 'control' THEN 'CT'
            WHEN 'progressive supranuclear palsy' THEN 'PSP' WHEN 'pathological aging' THEN 'PATH_AGE'
            ELSE diagnosis END AS diagnosis
FROM latest WHERE study = 'MAYO'
