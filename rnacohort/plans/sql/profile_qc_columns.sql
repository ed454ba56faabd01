-- Flags of metric columns: all missing, all zero, constant.
WITH u AS (
    UNPIVOT (SELECT * EXCLUDE (sample, run_id, AlignmentSummaryMetrics__CATEGORY) FROM qc_metrics)
    ON COLUMNS(*) INTO NAME column_name VALUE v
), n AS (SELECT count(*) AS rows FROM qc_metrics),
num AS (
    SELECT column_name, count(v) AS k, min(v) AS lo, max(v) AS hi FROM u GROUP BY 1
), names AS (
    SELECT column_name FROM (DESCRIBE SELECT * EXCLUDE (sample, run_id, AlignmentSummaryMetrics__CATEGORY) FROM qc_metrics)
), cat AS (
    SELECT 'AlignmentSummaryMetrics__CATEGORY' AS column_name, count(AlignmentSummaryMetrics__CATEGORY) AS k,
           min(AlignmentSummaryMetrics__CATEGORY) AS lo, max(AlignmentSummaryMetrics__CATEGORY) AS hi
    FROM qc_metrics
)
SELECT names.column_name, coalesce(num.k, 0) = 0 AS all_null,
       coalesce(num.k = n.rows AND num.k > 0 AND num.lo = 0 AND num.hi = 0, false) AS all_zero,
       coalesce(num.k > 0 AND num.lo = num.hi, false) AS constant
FROM names LEFT JOIN num USING (column_name), n
UNION ALL
SELECT column_name, k = 0, false, coalesce(k > 0 AND lo = hi, false) FROM cat
