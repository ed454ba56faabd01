-- APOE e4 dosage: strict code book for MAYO, substring rule for ROSMAP.
WITH latest AS (
    SELECT * FROM donors
    QUALIFY row_number() OVER (PARTITION BY individual_id ORDER BY revised_at DESC) = 1
)
SELECT individual_id, study, apoe_genotype,
       CASE WHEN apoe_genotype IS NULL THEN NULL
            WHEN study = 'MAYO' THEN CASE apoe_genotype WHEN 44 THEN 2 WHEN 24 THEN 1 WHEN 34 THEN 1
        WHEN 22 THEN 0 WHEN 23 THEN 0 WHEN 33 THEN 0 END
            WHEN apoe_genotype IN (44, 24, 34, 22, 23, 33) THEN CASE apoe_genotype WHEN 44 THEN 2 WHEN 24 THEN 1 WHEN 34 THEN 1
        WHEN 22 THEN 0 WHEN 23 THEN 0 WHEN 33 THEN 0 END
            WHEN contains(apoe_genotype::VARCHAR, '44') THEN 2
            WHEN contains(apoe_genotype::VARCHAR, '4') THEN 1
            ELSE 0 END::INTEGER AS apoe4_allele
FROM latest WHERE study IN ('ROSMAP', 'MAYO')
