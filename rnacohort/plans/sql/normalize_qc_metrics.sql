-- QC metrics under standard names, one row per specimen and run.
SELECT DISTINCT sample AS specimenID, run_id,
       AlignmentSummaryMetrics__CATEGORY AS AlignmentSummaryMetrics_CATEGORY,
       AlignmentSummaryMetrics__PF_READS_ALIGNED AS AlignmentSummaryMetrics_PF_READS_ALIGNED,
       AlignmentSummaryMetrics__PCT_PF_READS_ALIGNED AS AlignmentSummaryMetrics_PCT_PF_READS_ALIGNED,
       AlignmentSummaryMetrics__PCT_ADAPTER AS AlignmentSummaryMetrics_PCT_ADAPTER,
       AlignmentSummaryMetrics__BAD_CYCLES AS AlignmentSummaryMetrics_BAD_CYCLES,
       RnaSeqMetrics__PCT_INTRONIC_BASES AS RnaSeqMetrics_PCT_INTRONIC_BASES,
       RnaSeqMetrics__PCT_INTERGENIC_BASES AS RnaSeqMetrics_PCT_INTERGENIC_BASES,
       RnaSeqMetrics__PCT_CODING_BASES AS RnaSeqMetrics_PCT_CODING_BASES,
       RnaSeqMetrics__PCT_RIBOSOMAL_BASES AS RnaSeqMetrics_PCT_RIBOSOMAL_BASES,
       RnaSeqMetrics__MEDIAN_CV_COVERAGE AS RnaSeqMetrics_MEDIAN_CV_COVERAGE,
       RnaSeqMetrics__STRAND_SPECIFICITY AS RnaSeqMetrics_STRAND_SPECIFICITY
FROM qc_metrics
