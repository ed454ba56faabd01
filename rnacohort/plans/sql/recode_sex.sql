-- One sex vocabulary for all donors.
WITH latest AS (
    SELECT * FROM donors
    QUALIFY row_number() OVER (PARTITION BY individual_id ORDER BY revised_at DESC) = 1
)
SELECT individual_id,
       CASE WHEN study = 'ROSMAP' THEN CASE msex WHEN 0 THEN 'female' WHEN 1 THEN 'male' END
            WHEN lower(trim(sex)) IN ('female', 'male') THEN lower(trim(sex)) END AS sex
FROM latest
