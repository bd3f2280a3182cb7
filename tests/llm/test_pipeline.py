"""Stages of the corpus pipeline on small made-up rows."""

from __future__ import annotations

import corpus_pipeline


def test_one_of_each_group_stays(spark):
    text = " ".join(f"w{i}" for i in range(60))
    rows = [(5, text), (3, text + " more"), (None, text), (7, "one text"), (7, "another text"), (7, "one text"), (8, None), (9, None), (None, text + " end")]
    kept = corpus_pipeline.keep_one_of_each_group(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(3, text + " more"), (7, "one text"), (7, "another text"), (8, None), (9, None)], key=str)


def test_columns_of_any_name_stay(spark):
    docs = spark.createDataFrame([(1, "a b", 5, 6, 7)], "doc_id long, text string, row int, _row int, features int")
    assert corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect() == docs.collect()


def test_without_labels_no_document_is_toxic(spark, scratch):
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    docs = spark.createDataFrame([(1, "kill you"), (2, None)], "doc_id long, text string")
    assert sorted(corpus_pipeline.drop_toxic(spark, docs, scratch).collect()) == sorted(docs.collect())
