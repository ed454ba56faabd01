-- MAYO covariates with observed pmi after required-field filters and exclusions.
WITH latest AS (
    SELECT * FROM donors
    QUALIFY row_number() OVER (PARTITION BY individual_id ORDER BY revised_at DESC) = 1
),
counted AS (SELECT DISTINCT replace(specimen_id, '_CER', '_CBE') AS specimen_id FROM gene_counts),
s AS (SELECT DISTINCT replace(specimen_id, '_CER', '_CBE') AS specimen_id, individual_id, tissue, specimen_id_source
      FROM specimen_meta WHERE study = 'MAYO' AND assay = 'rnaSeq'),
a AS (SELECT DISTINCT replace(specimen_id, '_CER', '_CBE') AS specimen_id, rin, flowcell FROM assay_meta),
q AS (
    SELECT replace(sample, '_CER', '_CBE') AS specimen_id,
           AlignmentSummaryMetrics__PCT_PF_READS_ALIGNED, RnaSeqMetrics__PCT_INTRONIC_BASES,
           RnaSeqMetrics__PCT_INTERGENIC_BASES, RnaSeqMetrics__PCT_CODING_BASES
    FROM qc_metrics
    QUALIFY row_number() OVER (PARTITION BY replace(sample, '_CER', '_CBE')
                               ORDER BY AlignmentSummaryMetrics__PF_READS_ALIGNED DESC NULLS LAST, run_id) = 1
),
ex AS (SELECT DISTINCT replace(specimen_id, '_CER', '_CBE') AS id FROM sample_exclusions WHERE specimen_id IS NOT NULL)
SELECT s.specimen_id AS specimenID,
       CASE lower(trim(s.tissue)) WHEN 'temporal cortex' THEN 'TCX' WHEN 'cerebellum' THEN 'CBE' END AS tissue,
       CASE d.diagnosis WHEN 'Alzheimer Disease' THEN 'AD' WHEN 'control' THEN 'CT'
            WHEN 'progressive supranuclear palsy' THEN 'PSP' WHEN 'pathological aging' THEN 'PATH_AGE'
            ELSE d.diagnosis END AS diagnosis,
       (CASE d.apoe_genotype WHEN 44 THEN 2 WHEN 24 THEN 1 WHEN 34 THEN 1
        WHEN 22 THEN 0 WHEN 23 THEN 0 WHEN 33 THEN 0 END)::INTEGER AS apoe4_allele,
       d.sex, a.flowcell, CASE WHEN d.pmi < 0 THEN 0.0 ELSE d.pmi END AS pmi, a.rin AS RIN, a.rin * a.rin AS RIN2,
       TRY_CAST(trim(replace(d.age_death, '+', '')) AS DOUBLE) AS age_death,
       q.AlignmentSummaryMetrics__PCT_PF_READS_ALIGNED AS AlignmentSummaryMetrics_PCT_PF_READS_ALIGNED,
       q.RnaSeqMetrics__PCT_INTRONIC_BASES AS RnaSeqMetrics_PCT_INTRONIC_BASES,
       q.RnaSeqMetrics__PCT_INTERGENIC_BASES AS RnaSeqMetrics_PCT_INTERGENIC_BASES,
       q.RnaSeqMetrics__PCT_CODING_BASES AS RnaSeqMetrics_PCT_CODING_BASES
FROM s JOIN counted USING (specimen_id)
LEFT JOIN latest d USING (individual_id)
JOIN a USING (specimen_id) JOIN q USING (specimen_id)
WHERE a.rin IS NOT NULL AND q.RnaSeqMetrics__PCT_INTRONIC_BASES IS NOT NULL AND d.age_death IS NOT NULL
  AND s.specimen_id_source IS NOT NULL AND s.specimen_id NOT IN (SELECT id FROM ex)
