-- RNA-seq specimens with tissue code and exclusion-flag verdict.
SELECT DISTINCT specimen_id, individual_id, study, tissue, CASE lower(trim(tissue))
        WHEN 'dorsolateral prefrontal cortex' THEN 'DLPFC'
        WHEN 'posterior cingulate cortex' THEN 'PCC'
        WHEN 'head of caudate nucleus' THEN 'ACC'
        WHEN 'temporal cortex' THEN 'TCX'
        WHEN 'cerebellum' THEN 'CBE'
        WHEN 'frontal pole' THEN 'FP'
        WHEN 'superior temporal gyrus' THEN 'STG'
        WHEN 'inferior frontal gyrus' THEN 'IFG'
        WHEN 'parahippocampal gyrus' THEN 'PHG'
    END AS tissue_code, brodmann_area,
       exclude, exclude_reason,
       CASE study WHEN 'ROSMAP' THEN exclude IS NULL
                  WHEN 'MSBB' THEN coalesce(exclude = false, false)
                  WHEN 'MAYO' THEN true ELSE false END AS kept
FROM specimen_meta WHERE assay = 'rnaSeq'
