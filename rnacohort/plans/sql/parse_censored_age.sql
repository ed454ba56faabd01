-- Censored age text as numbers.
WITH latest AS (
    SELECT * FROM donors
    QUALIFY row_number() OVER (PARTITION BY individual_id ORDER BY revised_at DESC) = 1
)
SELECT individual_id, age_death, TRY_CAST(trim(replace(age_death, '+', '')) AS DOUBLE) AS age_death_num
FROM latest
