from __future__ import annotations

import corpus_pipeline


def test_every_stage_keeps_the_columns_and_only_removes(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = corpus_pipeline.materialize(spark, stage(spark, docs, small_dir), name.replace(" ", "_"))
        assert out.schema.simpleString() == docs.schema.simpleString()
        assert 0 < out.count() <= docs.count()
        assert out.join(docs, "doc_id", "left_anti").count() == 0
        docs = out
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, small_dir)
    assert packed.select("doc_id").distinct().count() == docs.count()


def test_odd_tables_pass_through(spark, odd_dir):
    assert corpus_pipeline.run(spark, odd_dir).count() > 0
