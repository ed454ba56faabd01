-- Current artifact per folder and name.
SELECT parent_id, name, artifact_id, version, versions FROM (
    SELECT *, count(*) OVER (PARTITION BY parent_id, name) AS versions,
           row_number() OVER (PARTITION BY parent_id, name ORDER BY version DESC, created_at DESC, artifact_id DESC) AS r
    FROM artifacts)
WHERE r = 1
