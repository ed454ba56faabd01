-- ROSMAP AD / CT / OTHER.
WITH latest AS (
    SELECT * FROM donors
    QUALIFY row_number() OVER (PARTITION BY individual_id ORDER BY revised_at DESC) = 1
)
SELECT individual_id,
       CASE WHEN braak >= 4 AND cerad <= 2 AND cogdx = 4 THEN 'AD'
            WHEN braak <= 3 AND cerad >= 3 AND cogdx = 1 THEN 'CT'
            ELSE 'OTHER' END AS diagnosis
FROM latest WHERE study = 'ROSMAP'
