-- Per gene and tissue: min, quartiles, mean and max of log-CPM.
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
), samples AS (
    SELECT DISTINCT specimen_id, study, individual_id, CASE lower(trim(tissue))
        WHEN 'dorsolateral prefrontal cortex' THEN 'DLPFC'
        WHEN 'posterior cingulate cortex' THEN 'PCC'
        WHEN 'head of caudate nucleus' THEN 'ACC'
        WHEN 'temporal cortex' THEN 'TCX'
        WHEN 'cerebellum' THEN 'CBE'
        WHEN 'frontal pole' THEN 'FP'
        WHEN 'superior temporal gyrus' THEN 'STG'
        WHEN 'inferior frontal gyrus' THEN 'IFG'
        WHEN 'parahippocampal gyrus' THEN 'PHG'
    END AS tissue_code
    FROM specimen_meta WHERE assay = 'rnaSeq'
)
SELECT split_part(v.feature, '.', 1) AS ensembl_gene_id, min(v.value) AS minimumLogCPM,
       quantile_cont(v.value, 0.25) AS quartile1LogCPM, quantile_cont(v.value, 0.5) AS medianLogCPM,
       avg(v.value) AS meanLogCPM, quantile_cont(v.value, 0.75) AS quartile3LogCPM,
       max(v.value) AS maximumLogCPM, s.tissue_code AS tissue
FROM vals v JOIN samples s USING (specimen_id)
WHERE s.tissue_code IS NOT NULL GROUP BY 1, 8
