-- Race and Hispanic origin in one numeric code book.
WITH latest AS (
    SELECT * FROM donors
    QUALIFY row_number() OVER (PARTITION BY individual_id ORDER BY revised_at DESC) = 1
)
SELECT individual_id, study,
       CASE WHEN study = 'MSBB' THEN CASE race WHEN 'W' THEN '1' WHEN 'B' THEN '2' WHEN 'A' THEN '6'
                                               WHEN 'U' THEN '9' WHEN 'H' THEN '9' END
            WHEN study = 'MAYO' THEN CASE WHEN race IS NULL THEN '9' WHEN race = 'White' THEN '1' ELSE race END
            ELSE race END AS race,
       CASE WHEN study = 'MSBB' THEN CASE WHEN race = 'H' THEN 1 ELSE 2 END
            WHEN study = 'MAYO' THEN NULL
            ELSE spanish END::INTEGER AS spanish
FROM latest
