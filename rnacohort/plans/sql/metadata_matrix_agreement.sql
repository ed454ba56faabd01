-- Specimens in metadata, in counts, or both.
WITH m AS (SELECT DISTINCT specimen_id FROM specimen_meta WHERE assay = 'rnaSeq' AND specimen_id IS NOT NULL),
c AS (SELECT DISTINCT specimen_id FROM gene_counts)
SELECT coalesce(m.specimen_id, c.specimen_id) AS specimen_id, m.specimen_id IS NOT NULL AS in_metadata,
       c.specimen_id IS NOT NULL AS in_counts
FROM m FULL OUTER JOIN c USING (specimen_id)
