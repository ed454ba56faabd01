-- MAYO donors with counted RNA-seq specimens, split by known pmi.
WITH latest AS (
    SELECT * FROM donors
    QUALIFY row_number() OVER (PARTITION BY individual_id ORDER BY revised_at DESC) = 1
),
s AS (SELECT DISTINCT individual_id FROM specimen_meta
      WHERE study = 'MAYO' AND assay = 'rnaSeq' AND specimen_id IN (SELECT specimen_id FROM gene_counts))
SELECT individual_id, pmi, CASE WHEN pmi IS NOT NULL THEN 'train' ELSE 'score' END AS role
FROM latest WHERE study = 'MAYO' AND individual_id IN (SELECT individual_id FROM s)
