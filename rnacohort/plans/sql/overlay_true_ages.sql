-- True ages replace censored ones; unmatched donors get NULL.
WITH latest AS (
    SELECT * FROM donors
    QUALIFY row_number() OVER (PARTITION BY individual_id ORDER BY revised_at DESC) = 1
)
SELECT d.individual_id, t.age_death, t.age_first_ad_dx, t.age_at_visit_max
FROM latest d LEFT JOIN true_ages t USING (individual_id)
WHERE d.study IN ('ROSMAP', 'MSBB')
