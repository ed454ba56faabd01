-- Assay records once per specimen with parsed stranded flag and squared RIN.
SELECT DISTINCT specimen_id, rin, rin * rin AS rin2, library_batch, sequencing_batch, flowcell, library_prep,
       read_length,
       CASE lower(trim(is_stranded)) WHEN 'true' THEN true WHEN 'false' THEN false END AS is_stranded,
       total_reads, sequenced_at
FROM assay_meta
