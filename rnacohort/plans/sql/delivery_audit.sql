-- Repeated and superseded rows and arrival window per run.
WITH d AS (SELECT DISTINCT * FROM gene_counts),
l AS (SELECT run_id, specimen_id, max(delivered_at) AS latest, count(DISTINCT delivered_at) AS k
      FROM gene_counts GROUP BY 1, 2)
SELECT g.run_id, count(DISTINCT g.specimen_id) AS specimens, count(*) AS rows,
       count(*) - (SELECT count(*) FROM d WHERE d.run_id = g.run_id) AS repeated_rows,
       (SELECT count(*) FROM d JOIN l USING (run_id, specimen_id)
        WHERE d.run_id = g.run_id AND d.delivered_at < l.latest) AS superseded_rows,
       min(g.delivered_at) AS first_delivered_at, max(g.delivered_at) AS last_delivered_at,
       (SELECT count(*) FROM l WHERE l.run_id = g.run_id AND l.k > 1) AS redelivered_specimens
FROM gene_counts g GROUP BY 1
