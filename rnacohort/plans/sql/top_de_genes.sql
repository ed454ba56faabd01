-- Ten most significant genes per result file and contrast.
SELECT file_id, Comparison, rank::INTEGER AS rank, ensembl_gene_id, logFC, adj_P_Val FROM (
    SELECT *, row_number() OVER (PARTITION BY file_id, Comparison
        ORDER BY adj_P_Val ASC NULLS LAST, P_Value ASC NULLS LAST, ensembl_gene_id ASC NULLS LAST) AS rank
    FROM de_results)
WHERE rank <= 10
