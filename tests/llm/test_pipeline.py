"""The corpus pipeline from end to end."""

import corpus_pipeline


def test_stages_only_leave_rows_out(spark, table_sets):
    folder = table_sets[1]
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder).persist()
        assert kept.columns == columns
        assert 0.8 * before < kept.count() < before, name
        assert kept.select("doc_id").join(docs, "doc_id", "left_anti").count() == 0
        docs, before = kept, kept.count()
    packed = corpus_pipeline.run(spark, folder)
    assert packed.select("doc_id").distinct().count() == before
