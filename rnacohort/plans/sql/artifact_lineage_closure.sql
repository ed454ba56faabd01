-- Every upstream artifact with the shortest path length.
WITH RECURSIVE edges AS (
    SELECT DISTINCT a.artifact_id, u AS ancestor_id
    FROM artifacts a, unnest(a.used) AS t(u)
    WHERE u IN (SELECT artifact_id FROM artifacts)
), walk(artifact_id, ancestor_id, depth) AS (
    SELECT artifact_id, ancestor_id, 1 FROM edges
    UNION
    SELECT w.artifact_id, e.ancestor_id, w.depth + 1
    FROM walk w JOIN edges e ON e.artifact_id = w.ancestor_id
    WHERE w.depth < (SELECT count(*) FROM artifacts)
)
SELECT artifact_id, ancestor_id, min(depth)::INTEGER AS depth FROM walk GROUP BY 1, 2
