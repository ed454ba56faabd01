-- Runs whose counts arrived 90 days or more after sequencing.
WITH s AS (SELECT flowcell AS run_id, min(sequenced_at) AS sequenced_at FROM assay_meta
           WHERE flowcell IS NOT NULL GROUP BY 1),
f AS (SELECT run_id, min(delivered_at) AS first_delivered_at FROM gene_counts GROUP BY 1),
j AS (SELECT f.run_id, s.sequenced_at, f.first_delivered_at,
             floor((epoch_us(f.first_delivered_at) - epoch_us(s.sequenced_at)) / 86400000000.0)::BIGINT AS lag_days
      FROM f JOIN s USING (run_id))
SELECT * FROM j WHERE lag_days >= 90
