-- Counts merged onto the first run's gene set, absent genes NULL.
WITH clean AS (
    SELECT DISTINCT c.run_id, c.specimen_id, c.feature, c.count, c.delivered_at
    FROM gene_counts c
    JOIN (SELECT run_id, specimen_id, max(delivered_at) AS latest FROM gene_counts GROUP BY 1, 2) l
      ON c.run_id = l.run_id AND c.specimen_id = l.specimen_id AND c.delivered_at = l.latest
),
first_run AS (SELECT run_id FROM clean GROUP BY 1 ORDER BY min(delivered_at), run_id LIMIT 1),
genes AS (SELECT DISTINCT feature FROM clean WHERE run_id IN (SELECT run_id FROM first_run)
          AND feature NOT IN ('N_unmapped', 'N_multimapping', 'N_noFeature', 'N_ambiguous')),
specimens AS (SELECT DISTINCT specimen_id FROM clean),
sums AS (SELECT specimen_id, feature, sum(count)::BIGINT AS count FROM clean GROUP BY 1, 2)
SELECT s.specimen_id, g.feature, sums.count
FROM specimens s CROSS JOIN genes g LEFT JOIN sums USING (specimen_id, feature)
