"""The corpus pipeline on a small data folder."""

import corpus_pipeline


def test_stages_keep_columns_and_shrink_the_corpus(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf001).cache()
        assert docs.columns == columns, name
        assert 0.5 * before < docs.count() <= before
    encoded = corpus_pipeline.encode_pieces(spark, docs, sf001)
    assert encoded.where("round_trip").count() == docs.count()
