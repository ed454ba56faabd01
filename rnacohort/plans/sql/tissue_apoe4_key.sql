-- MAYO tissue-by-APOE4 interaction labels.
WITH latest AS (
    SELECT * FROM donors
    QUALIFY row_number() OVER (PARTITION BY individual_id ORDER BY revised_at DESC) = 1
),
s AS (SELECT DISTINCT specimen_id, individual_id, tissue FROM specimen_meta WHERE study = 'MAYO' AND assay = 'rnaSeq')
SELECT s.specimen_id,
       coalesce(CASE lower(trim(s.tissue)) WHEN 'temporal cortex' THEN 'TCX' WHEN 'cerebellum' THEN 'CBE' END, 'NA')
       || '.' || coalesce((CASE d.apoe_genotype WHEN 44 THEN 2 WHEN 24 THEN 1 WHEN 34 THEN 1
        WHEN 22 THEN 0 WHEN 23 THEN 0 WHEN 33 THEN 0 END)::VARCHAR, 'NA') AS key
FROM s LEFT JOIN latest d USING (individual_id)
