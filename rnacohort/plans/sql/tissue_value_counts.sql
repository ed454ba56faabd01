-- Raw tissue label frequencies among RNA-seq specimens.
SELECT study, tissue, count(*) AS specimens
FROM (SELECT DISTINCT specimen_id, study, tissue FROM specimen_meta WHERE assay = 'rnaSeq' AND tissue IS NOT NULL)
GROUP BY 1, 2
