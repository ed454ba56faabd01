-- Counted features split into gene ID and version.
SELECT DISTINCT feature, split_part(feature, '.', 1) AS gene_id,
       CASE WHEN contains(feature, '.') THEN split_part(feature, '.', 2) END AS version
FROM gene_counts
