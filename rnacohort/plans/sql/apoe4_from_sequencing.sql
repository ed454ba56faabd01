-- MSBB APOE e4 dosage from agreeing non-excluded sequencing calls.
WITH latest AS (
    SELECT * FROM donors
    QUALIFY row_number() OVER (PARTITION BY individual_id ORDER BY revised_at DESC) = 1
),
calls AS (
    SELECT individual_id, min(coalesce(wgs_e4_dosage, wes_e4_dosage)) AS lo,
           max(coalesce(wgs_e4_dosage, wes_e4_dosage)) AS hi
    FROM apoe_calls WHERE exclude = false GROUP BY 1
)
SELECT d.individual_id, CASE WHEN c.lo = c.hi THEN c.lo END::INTEGER AS apoe4_allele
FROM latest d LEFT JOIN calls c USING (individual_id)
WHERE d.study = 'MSBB'
