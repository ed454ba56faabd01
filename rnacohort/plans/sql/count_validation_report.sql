-- Completeness checks per clean delivery.
WITH clean AS (
    SELECT DISTINCT c.run_id, c.specimen_id, c.feature, c.count, c.delivered_at
    FROM gene_counts c
    JOIN (SELECT run_id, specimen_id, max(delivered_at) AS latest FROM gene_counts GROUP BY 1, 2) l
      ON c.run_id = l.run_id AND c.specimen_id = l.specimen_id AND c.delivered_at = l.latest
),
f AS (SELECT count(DISTINCT feature) AS nf FROM clean),
per AS (
    SELECT run_id, specimen_id, count(*) AS n_rows, count(DISTINCT feature) AS n_features,
           count(*) FILTER (WHERE feature IN ('N_unmapped', 'N_multimapping', 'N_noFeature', 'N_ambiguous')) AS summary_rows,
           count(*) FILTER (WHERE count < 0) AS negative_counts
    FROM clean GROUP BY 1, 2
)
SELECT run_id, specimen_id, n_rows, n_features, (f.nf - n_features)::BIGINT AS missing_features, summary_rows,
       negative_counts, (f.nf - n_features) = 0 AND n_rows = n_features AND summary_rows = 4 AS complete
FROM per, f
