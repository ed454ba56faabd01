-- Earliest revision patched by the latest one (pmi and braak, even NULL).
WITH base AS (
    SELECT * FROM donors
    QUALIFY row_number() OVER (PARTITION BY individual_id ORDER BY revised_at) = 1
), last AS (
    SELECT * FROM donors
    QUALIFY row_number() OVER (PARTITION BY individual_id ORDER BY revised_at DESC) = 1
), n AS (SELECT individual_id, count(DISTINCT revised_at) AS k FROM donors GROUP BY 1)
SELECT b.individual_id,
       CASE WHEN n.k > 1 THEN l.pmi ELSE b.pmi END AS pmi,
       CASE WHEN n.k > 1 THEN l.braak ELSE b.braak END AS braak,
       n.k > 1 AS patched
FROM base b JOIN last l USING (individual_id) JOIN n USING (individual_id)
