-- Sorted distinct tissue codes per cohort.
WITH c AS (SELECT DISTINCT study, CASE lower(trim(tissue))
        WHEN 'dorsolateral prefrontal cortex' THEN 'DLPFC'
        WHEN 'posterior cingulate cortex' THEN 'PCC'
        WHEN 'head of caudate nucleus' THEN 'ACC'
        WHEN 'temporal cortex' THEN 'TCX'
        WHEN 'cerebellum' THEN 'CBE'
        WHEN 'frontal pole' THEN 'FP'
        WHEN 'superior temporal gyrus' THEN 'STG'
        WHEN 'inferior frontal gyrus' THEN 'IFG'
        WHEN 'parahippocampal gyrus' THEN 'PHG'
    END AS tissue_code FROM specimen_meta WHERE assay = 'rnaSeq')
SELECT study, tissue_code,
       (row_number() OVER (PARTITION BY study ORDER BY tissue_code::BLOB))::INTEGER AS position
FROM c WHERE tissue_code IS NOT NULL
