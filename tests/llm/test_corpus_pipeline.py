"""The corpus pipeline on a small made-up corpus."""

from __future__ import annotations

import random

import corpus_pipeline


def test_stages_drop_what_they_should_and_keep_clean_documents(spark, tmp_path):
    draw = random.Random(9)
    text = lambda size: " ".join("".join(draw.choices(["ba", "lo", "mi", "na", "st"], k=3))
                                 for _ in range(size))
    shared, benchmark = text(60), text(25)
    clean = [(i, text(150), "xx", "s", 0) for i in range(30)]
    rows = clean + [(100, clean[4][1], "xx", "s", 0), (101, f"{text(40)} {benchmark}", None, "s", 0),
                    (102, f"{text(90)} {shared}", "xx", "s", 0),
                    (103, f"{text(90)} {shared}", "xx", "s", 0), (104, "12 %", "xx", "s", 0),
                    (105, None, None, None, None)]
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, "
                                "n_chars bigint").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, benchmark)], "item_id bigint, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path)).toPandas()
    assert set(packed["doc_id"]) == {*range(30), 102, 103}
    sizes = packed.groupby("doc_id")["length"].sum()
    assert sizes[103] < 0.75 * sizes[102]


def test_middle_stages_return_the_columns_of_documents(spark):
    columns = "doc_id bigint, text string, lang string, source string, n_chars bigint"
    docs = spark.createDataFrame([(1, "one two three", "xx", "s", 13)], columns)
    for _, stage in corpus_pipeline.STAGES[:3]:
        assert stage(spark, docs, "").schema.simpleString() == docs.schema.simpleString()
        assert stage(spark, docs.limit(0), "").count() == 0
