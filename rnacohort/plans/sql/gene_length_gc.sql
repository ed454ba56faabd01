-- Distinct gene-to-length and gene-to-GC pairs.
SELECT DISTINCT ensembl_gene_id, gene_length, percentage_gene_gc_content FROM gene_annotation
