-- Specimen keys of each table described by the biospecimen table.
WITH ref AS (SELECT DISTINCT specimen_id FROM specimen_meta WHERE specimen_id IS NOT NULL),
k AS (
    SELECT 'gene_counts' AS source, specimen_id AS id FROM gene_counts
    UNION SELECT 'assay_meta', specimen_id FROM assay_meta
    UNION SELECT 'qc_metrics', sample FROM qc_metrics
    UNION SELECT 'sample_exclusions', specimen_id FROM sample_exclusions
)
SELECT source, count(*) AS keys, count(ref.specimen_id) AS matched, count(*) - count(ref.specimen_id) AS unmatched
FROM k LEFT JOIN ref ON k.id = ref.specimen_id
WHERE k.id IS NOT NULL GROUP BY 1
