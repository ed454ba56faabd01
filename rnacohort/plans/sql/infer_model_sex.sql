-- DE rows labelled with their file's model and their sex stratum.
WITH per_file AS (
    SELECT file_id, count(*) AS rows,
        bool_and(coalesce(contains(Comparison, '_CBE') OR contains(Comparison, '_TCX'), false)) AS mayo,
        bool_and(coalesce(contains(Comparison, '_DLPFC') OR contains(Comparison, '_PCC') OR contains(Comparison, '_ACC'), false)) AS rosmap,
        bool_and(coalesce(contains(Comparison, '_FP') OR contains(Comparison, '_STG') OR contains(Comparison, '_IFG') OR contains(Comparison, '_PHG'), false)) AS mssm,
        bool_and(coalesce(contains(Comparison, 'age_death'), false)) AS aod,
        bool_and(coalesce(contains(Comparison, '_female_') OR contains(Comparison, '_male_'), false)) AS sexed
    FROM de_results GROUP BY 1
), studies AS (
    SELECT *, CASE WHEN mayo THEN 'MAYO' WHEN rosmap THEN 'ROSMAP' WHEN mssm THEN 'MSSM' END AS Study FROM per_file
), rows AS (
    SELECT d.file_id, d.Comparison, d.ensembl_gene_id, s.Study,
        CASE s.Study
            WHEN 'MAYO' THEN CASE WHEN contains(d.Comparison, '_TCX') THEN 'TCX' WHEN contains(d.Comparison, '_CBE') THEN 'CBE' END
            WHEN 'ROSMAP' THEN CASE WHEN contains(d.Comparison, '_ACC') THEN 'ACC' WHEN contains(d.Comparison, '_PCC') THEN 'PCC'
                                    WHEN contains(d.Comparison, '_DLPFC') THEN 'DLPFC' END
            WHEN 'MSSM' THEN CASE WHEN contains(d.Comparison, '_PHG') THEN 'PHG' WHEN contains(d.Comparison, '_IFG') THEN 'IFG'
                                  WHEN contains(d.Comparison, '_STG') THEN 'STG' WHEN contains(d.Comparison, '_FP') THEN 'FP' END
        END AS Tissue
    FROM de_results d JOIN studies s USING (file_id)
), tissues AS (
    SELECT file_id, list(DISTINCT Tissue) FILTER (WHERE Tissue IS NOT NULL) AS ts FROM rows GROUP BY 1
), diag AS (
    SELECT r.file_id,
        bool_and(coalesce(list_contains(list_transform(t.ts, lambda x: 'AD_' || x || ' - CT_' || x), r.Comparison), false)) AS diag
    FROM rows r JOIN tissues t USING (file_id) GROUP BY 1
), models AS (
    SELECT s.*, CASE WHEN s.aod THEN 'Diagnosis.AOD' WHEN s.sexed THEN 'Diagnosis.Sex'
                     WHEN g.diag THEN 'Diagnosis' END AS Model
    FROM studies s JOIN diag g USING (file_id)
)
SELECT r.file_id, r.Comparison, r.ensembl_gene_id, m.Model,
       CASE WHEN m.Model = 'Diagnosis.Sex' THEN CASE WHEN contains(r.Comparison, '_male_') THEN 'MALE' ELSE 'FEMALE' END
            WHEN m.Model IS NOT NULL THEN 'ALL' END AS Sex,
       CASE WHEN m.Model IS NOT NULL THEN 'AD-CONTROL' ELSE r.Comparison END AS Comparison_out
FROM rows r JOIN models m USING (file_id)
