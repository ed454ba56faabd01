-- Best MSBB specimen per donor and tissue.
WITH cand AS (
    SELECT DISTINCT specimen_id, individual_id, CASE lower(trim(tissue))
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
    FROM specimen_meta WHERE study = 'MSBB' AND assay = 'rnaSeq' AND individual_id IS NOT NULL
), a AS (SELECT DISTINCT specimen_id, rin FROM assay_meta),
r AS (SELECT sample AS specimen_id, max(AlignmentSummaryMetrics__PF_READS_ALIGNED)::BIGINT AS reads FROM qc_metrics GROUP BY 1),
j AS (SELECT c.individual_id, c.tissue_code, c.specimen_id, a.rin, r.reads
      FROM cand c LEFT JOIN a USING (specimen_id) LEFT JOIN r USING (specimen_id))
SELECT * FROM j
QUALIFY row_number() OVER (PARTITION BY individual_id, tissue_code
                           ORDER BY rin DESC NULLS LAST, reads DESC NULLS LAST, specimen_id ASC NULLS LAST) = 1
