"""The corpus pipeline over the small tables."""

from __future__ import annotations

import corpus_pipeline


def test_each_stage_takes_effect(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    got = corpus_pipeline.run(spark, small)
    assert got.columns == [*docs.columns, "piece_ids", "decoded"]
    assert 0 < got.count() < docs.count()
    assert got.where("decoded <> text OR n_chars <> length(text)").count() == 0


def test_documents_without_any_language_label_stay(spark, small):
    texts = ["plain words", "жи ма то", "12 !", "", None]  # made up for the test
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    kept = corpus_pipeline.with_language(spark, docs, small)
    assert sorted(map(tuple, kept.collect())) == [(0, texts[0], None), (1, texts[1], None)]
    some = docs.union(spark.createDataFrame([(9, "plain old words", "en")], docs.schema))
    assert {tuple(r)[::2] for r in corpus_pipeline.with_language(spark, some, small).collect()} == {(0, "en"), (1, "en"), (9, "en")}
