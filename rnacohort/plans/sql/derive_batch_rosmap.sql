-- ROSMAP final sequencing batch.
WITH s AS (SELECT DISTINCT specimen_id, notes FROM specimen_meta WHERE study = 'ROSMAP' AND assay = 'rnaSeq'),
a AS (SELECT DISTINCT specimen_id, library_batch, sequencing_batch FROM assay_meta),
b AS (
    SELECT s.specimen_id, replace(s.notes, 'data contribution batch ', '') AS data_contribution,
           CASE WHEN a.library_batch IN ('0', '6', '7') THEN '9'
                ELSE replace(replace(a.sequencing_batch, 'NYGC', ''), 'RISK_', '') END AS sequencing_batch
    FROM s JOIN a USING (specimen_id)
)
SELECT specimen_id, data_contribution, sequencing_batch,
       coalesce(data_contribution, 'NA') || '_' || coalesce(sequencing_batch, 'NA') AS final_batch
FROM b
