-- Per run and specimen: totals of its latest delivery over the whole table.
WITH clean AS (
    SELECT DISTINCT c.run_id, c.specimen_id, c.feature, c.count, c.delivered_at
    FROM gene_counts c
    JOIN (SELECT run_id, specimen_id, max(delivered_at) AS latest FROM gene_counts GROUP BY 1, 2) l
      ON c.run_id = l.run_id AND c.specimen_id = l.specimen_id AND c.delivered_at = l.latest
),
per AS (SELECT run_id, specimen_id, max(delivered_at) AS latest_delivered_at,
               count(DISTINCT delivered_at) AS deliveries
        FROM gene_counts GROUP BY 1, 2),
kept AS (SELECT run_id, specimen_id,
                coalesce(sum(count) FILTER (WHERE NOT starts_with(feature, 'N_')), 0)::BIGINT AS library_size,
                count(DISTINCT feature) AS n_features
         FROM clean GROUP BY 1, 2)
SELECT p.run_id, p.specimen_id, p.latest_delivered_at, p.deliveries, k.library_size, k.n_features
FROM per p JOIN kept k USING (run_id, specimen_id)
