-- Library size and unassigned-read totals per specimen.
WITH clean AS (
    SELECT DISTINCT c.run_id, c.specimen_id, c.feature, c.count, c.delivered_at
    FROM gene_counts c
    JOIN (SELECT run_id, specimen_id, max(delivered_at) AS latest FROM gene_counts GROUP BY 1, 2) l
      ON c.run_id = l.run_id AND c.specimen_id = l.specimen_id AND c.delivered_at = l.latest
),
agg AS (
    SELECT specimen_id, count(DISTINCT run_id) AS n_runs,
           coalesce(sum(count) FILTER (WHERE NOT starts_with(feature, 'N_')), 0)::BIGINT AS library_size,
           coalesce(sum(count) FILTER (WHERE feature = 'N_unmapped'), 0)::BIGINT AS n_unmapped,
           coalesce(sum(count) FILTER (WHERE feature = 'N_multimapping'), 0)::BIGINT AS n_multimapping,
           coalesce(sum(count) FILTER (WHERE feature = 'N_noFeature'), 0)::BIGINT AS n_nofeature,
           coalesce(sum(count) FILTER (WHERE feature = 'N_ambiguous'), 0)::BIGINT AS n_ambiguous
    FROM clean GROUP BY 1
)
SELECT *, CASE WHEN library_size + n_unmapped + n_multimapping + n_nofeature + n_ambiguous <> 0
               THEN library_size / (library_size + n_unmapped + n_multimapping + n_nofeature + n_ambiguous) END
          AS assigned_fraction
FROM agg
