-- RNA-seq specimens with RIN of at least 5.
SELECT DISTINCT s.specimen_id, s.study, a.rin
FROM specimen_meta s JOIN (SELECT DISTINCT specimen_id, rin FROM assay_meta) a USING (specimen_id)
WHERE s.assay = 'rnaSeq' AND a.rin >= 5
