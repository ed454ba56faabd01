-- ROSMAP project IDs zero-padded to eight characters.
SELECT DISTINCT individual_id, projid,
       CASE WHEN length(projid) < 8 THEN lpad(projid, 8, '0') ELSE projid END AS projid8
FROM donors WHERE study = 'ROSMAP' AND projid IS NOT NULL
