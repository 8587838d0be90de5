"""The corpus pipeline, stage by stage, on the small tables."""

from pyspark.sql import functions as F

import corpus_pipeline


def test_the_mix_keeps_rows_without_an_id_and_repeats_none_too_often(spark):
    rows = [(None if i % 10 == 0 else i % 50, "word " * (i % 9 + 1), "en", "ab"[i % 2], i) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    mixed = corpus_pipeline.mix_sources(spark, docs, "")
    assert mixed.columns == docs.columns
    copies = [r["count"] for r in mixed.groupBy("n_chars").count().collect()]
    assert max(copies) <= 2 and mixed.where("doc_id IS NULL").count() > 0
    assert sum(copies) > 200


def test_every_stage_hands_on_documents(spark, sf_mid):
    docs = spark.read.parquet(f"{sf_mid}/documents.parquet")
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, sf_mid).checkpoint()
        assert kept.columns == docs.columns, name
        assert 0 < kept.count() <= 2 * docs.count(), name
    labels = spark.read.parquet(f"{sf_mid}/labels.parquet")
    toxic = docs.join(labels.where("toxic = 1"), "doc_id")
    assert kept.select("doc_id").distinct().join(toxic, "doc_id").count() < 0.5 * toxic.count()
    ids = corpus_pipeline.STAGES[-1][1](spark, kept, sf_mid)
    assert ids.count() == kept.count() and ids.where(F.size("ids") != F.col("n_tokens")).isEmpty()
