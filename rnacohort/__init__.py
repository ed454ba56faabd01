"""Spark-native preparation of multi-cohort brain RNA-seq studies.

The package turns raw count deliveries, specimen, assay, QC and clinical
tables into harmonised covariate tables, aligned long count matrices,
normalised expression summaries, imputed covariates and merged
differential-expression tables.  Everything runs as Spark DataFrame jobs.

Layout:

* ``sources``   readers and writers: Parquet tables, delimited files, wide
                matrices and the lineage manifest.
* ``functions`` column expressions: code books, ID repair, parsing.
* ``operators`` DataFrame operators: counts, relational helpers, profiling,
                summaries, differential-expression labelling, imputation.
* ``plans``     end-to-end jobs that read the input tables by name.
* ``streaming`` incremental jobs over arriving count deliveries.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
