-- Rows, deliveries and runs per UTC day of delivery.
SELECT CAST(timezone('UTC', delivered_at) AS DATE) AS day, count(*) AS rows,
       count(DISTINCT (run_id, specimen_id, delivered_at)) AS deliveries, count(DISTINCT run_id) AS runs
FROM gene_counts GROUP BY 1
