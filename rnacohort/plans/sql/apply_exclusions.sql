-- RNA-seq specimens left after exclusion lists, with repaired IDs.
WITH s AS (SELECT DISTINCT specimen_id, study FROM specimen_meta WHERE assay = 'rnaSeq'),
ex AS (SELECT DISTINCT replace(specimen_id, '_CER', '_CBE') AS id FROM sample_exclusions WHERE specimen_id IS NOT NULL)
SELECT replace(specimen_id, '_CER', '_CBE') AS specimen_id, specimen_id AS raw_specimen_id, study
FROM s WHERE replace(specimen_id, '_CER', '_CBE') IS NULL
   OR replace(specimen_id, '_CER', '_CBE') NOT IN (SELECT id FROM ex)
