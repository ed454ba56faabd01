-- MSBB CERAD scores on the ROSMAP scale.
WITH latest AS (
    SELECT * FROM donors
    QUALIFY row_number() OVER (PARTITION BY individual_id ORDER BY revised_at DESC) = 1
)
SELECT individual_id, cerad,
       CASE cerad WHEN 1 THEN 4 WHEN 2 THEN 1 WHEN 3 THEN 2 WHEN 4 THEN 3 END::INTEGER AS ceradsc
FROM latest WHERE study = 'MSBB'
