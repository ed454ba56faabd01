-- Share of each tissue's specimens in which each gene is detected.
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
SELECT s.tissue_code, m.feature, count(*) AS n_specimens, count(*) FILTER (WHERE m.count > 0) AS n_detected,
       count(*) FILTER (WHERE m.count > 0) / count(*) AS detected_fraction
FROM matrix m JOIN samples s USING (specimen_id)
WHERE s.tissue_code IS NOT NULL GROUP BY 1, 2
