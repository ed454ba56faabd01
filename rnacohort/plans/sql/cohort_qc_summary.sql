-- RNA-seq specimens, assay coverage, mean RIN and alignment rate per cohort and tissue.
WITH s AS (SELECT DISTINCT specimen_id, study, CASE lower(trim(tissue))
        WHEN 'dorsolateral prefrontal cortex' THEN 'DLPFC'
        WHEN 'posterior cingulate cortex' THEN 'PCC'
        WHEN 'head of caudate nucleus' THEN 'ACC'
        WHEN 'temporal cortex' THEN 'TCX'
        WHEN 'cerebellum' THEN 'CBE'
        WHEN 'frontal pole' THEN 'FP'
        WHEN 'superior temporal gyrus' THEN 'STG'
        WHEN 'inferior frontal gyrus' THEN 'IFG'
        WHEN 'parahippocampal gyrus' THEN 'PHG'
    END AS tissue_code FROM specimen_meta WHERE assay = 'rnaSeq'),
a AS (SELECT DISTINCT specimen_id, rin FROM assay_meta),
q AS (SELECT DISTINCT sample, run_id, AlignmentSummaryMetrics__PCT_PF_READS_ALIGNED AS pct FROM qc_metrics),
qs AS (SELECT sample AS specimen_id, sum(pct) AS qsum, count(pct) AS qn FROM q GROUP BY 1)
SELECT s.study, s.tissue_code, count(*) AS specimens, count(a.specimen_id) AS with_assay,
       avg(a.rin) AS mean_rin, sum(qs.qsum) / sum(qs.qn) AS mean_pct_aligned
FROM s LEFT JOIN a USING (specimen_id) LEFT JOIN qs USING (specimen_id)
GROUP BY 1, 2
