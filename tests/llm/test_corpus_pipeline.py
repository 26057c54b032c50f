import corpus_pipeline


def test_each_stage_takes_effect(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder).checkpoint()
        assert kept.schema.names == docs.schema.names, name
        assert kept.count() > 0 and kept.exceptAll(docs).union(docs.exceptAll(kept)).count() > 0, name
        docs = kept
    ids = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert ids.count() == docs.count()
