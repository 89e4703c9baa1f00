"""The corpus pipeline: each stage's decisions take effect and clean documents pass.

The credential is made up for the test.
"""

import os

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_on_small_table(spark, small_dir):
    docs = corpus_pipeline.read_documents(spark, small_dir)
    columns, counts = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.written(stage(spark, docs, small_dir), name)
        assert docs.columns == columns
        counts.append(docs.count())
    assert counts[0] > counts[1] > counts[2] >= counts[3] == counts[4] > counts[0] / 3
    assert docs.where(F.col("text").rlike('token = "[0-9a-f]{40}')).count() == 0
    assert docs.where("n_chars != char_length(text)").count() == 0
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, small_dir)
    assert pieces.select("doc_id").distinct().count() == counts[4]


def test_edited_copy_is_dropped(spark, small_dir):
    words = [f"word{k}" for k in range(60)]
    texts = [" ".join(words), " ".join([*words[:20], "new", *words[21:40], "other", *words[41:]]), "something else"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert sorted(row.doc_id for row in corpus_pipeline.keep_one_of_each_group(spark, docs, small_dir).collect()) == [0, 2]


def test_odd_rows_pass_each_stage(spark, data_root):
    folder = os.path.join(data_root, "odd")
    docs = corpus_pipeline.read_documents(spark, folder).limit(150)
    made_up = spark.createDataFrame([(None, "password: abcdefgh", None, None, None), (None, None, None, None, None)], docs.schema)
    docs = corpus_pipeline.written(docs.unionByName(made_up), "documents")
    hidden = corpus_pipeline.hide_secrets(spark, docs, folder)
    assert hidden.where("doc_id IS NULL AND text = '[SECRET]'").count() == 1
    for _, stage in corpus_pipeline.STAGES[1:]:
        assert stage(spark, docs, folder).count() > 100
        assert stage(spark, docs.limit(0), folder).count() == 0
