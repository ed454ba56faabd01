-- Artifact tags inherited from the first input, own tags overriding.
WITH tags AS (
    SELECT artifact_id, t.pos, t.tag.key AS key, t.tag."values" AS vals
    FROM (SELECT artifact_id, unnest(list_zip(coalesce(annotations, []), range(len(coalesce(annotations, []))))) AS z
          FROM artifacts) s, LATERAL (SELECT z[1] AS tag, z[2] AS pos) t
), src AS (SELECT artifact_id, used[1] AS source_id FROM artifacts WHERE len(used) > 0),
allt AS (
    SELECT artifact_id, key, vals, 0 AS prio, pos FROM tags
    UNION ALL
    SELECT s.artifact_id, t.key, t.vals, 1, t.pos FROM src s JOIN tags t ON t.artifact_id = s.source_id
)
SELECT artifact_id, key, arg_min(vals, prio * 1000000 + pos) AS "values" FROM allt GROUP BY 1, 2
