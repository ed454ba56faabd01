-- One vector of mean log-CPM per MAYO donor over the genes expressed in MAYO specimens.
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
s AS (SELECT DISTINCT specimen_id, individual_id FROM specimen_meta
      WHERE study = 'MAYO' AND assay = 'rnaSeq' AND individual_id IS NOT NULL
        AND specimen_id IN (SELECT specimen_id FROM matrix)),
expr AS (SELECT v.feature FROM vals v JOIN s USING (specimen_id) GROUP BY 1
         HAVING 2 * count(*) FILTER (WHERE v.value >= 1) >= (SELECT count(DISTINCT specimen_id) FROM s)),
means AS (SELECT s.individual_id, v.feature, avg(v.value) AS m FROM vals v JOIN s USING (specimen_id)
          WHERE v.feature IN (SELECT feature FROM expr) GROUP BY 1, 2),
donors AS (SELECT DISTINCT individual_id FROM s)
SELECT d.individual_id, list(means.m ORDER BY e.feature) AS features
FROM donors d CROSS JOIN expr e
LEFT JOIN means ON means.individual_id = d.individual_id AND means.feature = e.feature
GROUP BY 1
