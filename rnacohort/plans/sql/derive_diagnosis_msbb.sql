-- MSBB AD / CT / OTHER with CERAD on the ROSMAP scale.
WITH latest AS (
    SELECT * FROM donors
    QUALIFY row_number() OVER (PARTITION BY individual_id ORDER BY revised_at DESC) = 1
),
d AS (SELECT *, CASE cerad WHEN 1 THEN 4 WHEN 2 THEN 1 WHEN 3 THEN 2 WHEN 4 THEN 3 END AS ceradsc
      FROM latest WHERE study = 'MSBB')
SELECT individual_id,
       CASE WHEN braak >= 4 AND ceradsc <= 2 AND cdr >= 1 THEN 'AD'
            WHEN braak <= 3 AND ceradsc >= 3 AND cdr <= 0.5 THEN 'CT'
            ELSE 'OTHER' END AS diagnosis
FROM d
