"""The corpus pipeline on a small stored folder."""
import corpus_pipeline


def test_stages_keep_columns_and_take_effect(spark, small_tables):
    docs = before = spark.read.parquet(f"{small_tables}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, small_tables).checkpoint()
        assert after.columns == before.columns and after.dtypes == before.dtypes, name
        assert 0 < after.count() <= docs.count()
        docs = after
    assert docs.where("text rlike '[a-z0-9]@[a-z0-9]+[.]'").count() == 0
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, small_tables)
    assert pieces.select("doc_id").distinct().count() == docs.count()


def test_run_reads_back_every_stage(spark, small_tables):
    assert corpus_pipeline.run(spark, small_tables).count() > 0
