-- Donor ID of every counted specimen.
WITH c AS (SELECT DISTINCT specimen_id FROM gene_counts),
l AS (SELECT specimen_id, individual_id FROM specimen_meta WHERE assay = 'rnaSeq')
SELECT c.specimen_id, l.individual_id FROM c LEFT JOIN l USING (specimen_id)
