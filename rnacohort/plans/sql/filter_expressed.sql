-- Genes with log-CPM of at least 1 in at least half of all specimens.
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
), lib AS (SELECT specimen_id, sum(count) AS library FROM matrix GROUP BY 1),
vals AS (
    SELECT m.specimen_id, m.feature, log2((m.count + 0.5) / (l.library + 1) * 1e6) AS value
    FROM matrix m JOIN lib l USING (specimen_id)
),
n AS (SELECT count(DISTINCT specimen_id) AS n FROM vals),
f AS (SELECT feature, count(*) FILTER (WHERE value >= 1) AS n_expressed FROM vals GROUP BY 1)
SELECT f.feature, f.n_expressed::BIGINT AS n_expressed, n.n::BIGINT AS n_specimens
FROM f, n WHERE 2 * f.n_expressed >= n.n
