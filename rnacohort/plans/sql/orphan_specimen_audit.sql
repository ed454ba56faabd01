-- RNA-seq specimens with counts but no known donor, by exclusion reason.
WITH counted AS (SELECT DISTINCT specimen_id FROM gene_counts),
rna AS (SELECT DISTINCT s.specimen_id, s.individual_id, s.exclude_reason
        FROM specimen_meta s JOIN counted USING (specimen_id) WHERE s.assay = 'rnaSeq'),
orphans AS (SELECT * FROM rna WHERE individual_id IS NULL
            OR individual_id NOT IN (SELECT individual_id FROM donors WHERE individual_id IS NOT NULL))
SELECT exclude_reason, count(DISTINCT specimen_id) AS orphans,
       (SELECT count(DISTINCT specimen_id) FROM rna) AS total_rnaseq
FROM orphans GROUP BY 1
