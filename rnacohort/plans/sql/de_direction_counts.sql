-- Up, down, unchanged and other genes per result file and contrast.
SELECT file_id, Comparison,
       count(*) FILTER (WHERE upper(trim(Direction)) = 'UP') AS n_up,
       count(*) FILTER (WHERE upper(trim(Direction)) = 'DOWN') AS n_down,
       count(*) FILTER (WHERE upper(trim(Direction)) = 'NONE') AS n_none,
       count(*) FILTER (WHERE Direction IS NULL OR upper(trim(Direction)) NOT IN ('UP', 'DOWN', 'NONE')) AS n_other,
       min(adj_P_Val) AS min_adj_p
FROM de_results GROUP BY 1, 2
