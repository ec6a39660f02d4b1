"""The corpus pipeline end to end."""

import corpus_pipeline


def test_stages_keep_columns_and_pack_the_rest(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    pieces = corpus_pipeline.run(spark, sf001)
    packed = {row.doc_id for row in pieces.select("doc_id").distinct().collect()}
    assert packed and packed < {row.doc_id for row in docs.select("doc_id").collect()}
    cut = corpus_pipeline.cut_repeated_text(spark, docs, sf001)
    assert cut.columns == docs.columns and cut.count() == docs.count()
