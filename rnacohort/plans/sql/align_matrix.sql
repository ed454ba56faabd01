-- Matrix cells of specimens described by metadata.
WITH clean AS (
    SELECT DISTINCT c.run_id, c.specimen_id, c.feature, c.count, c.delivered_at
    FROM gene_counts c
    JOIN (SELECT run_id, specimen_id, max(delivered_at) AS latest FROM gene_counts GROUP BY 1, 2) l
      ON c.run_id = l.run_id AND c.specimen_id = l.specimen_id AND c.delivered_at = l.latest
), matrix AS (
    SELECT specimen_id, feature, sum(count)::BIGINT AS count
    FROM clean
    WHERE feature NOT IN ('N_unmapped', 'N_multimapping', 'N_noFeature', 'N_ambiguous')
    GROUP BY 1, 2
)
SELECT * FROM matrix WHERE specimen_id IN
    (SELECT specimen_id FROM specimen_meta WHERE assay = 'rnaSeq' AND individual_id IS NOT NULL)
