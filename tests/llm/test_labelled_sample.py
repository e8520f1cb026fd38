"""The labelled texts that models are fitted to."""

from starmart.llm.queries import _labelled

DOCUMENTS = [(1, "b"), (1, "a"), (2, None), (3, "c"), (None, "d"), (5, "e")]
LABELS = [(1, 1), (1, 1), (2, 0), (3, None), (None, 1), (9, 1)]


def test_each_labelled_id_gives_one_text(spark):
    documents = spark.createDataFrame(DOCUMENTS, "doc_id bigint, text string")
    labels = spark.createDataFrame(LABELS, "doc_id bigint, toxic int")
    found = _labelled(documents, labels, "toxic", 100).collect()
    assert sorted((row.doc_id, row.toxic, row.text) for row in found) == [(1, 1, "a"), (2, 0, None)]
    assert _labelled(documents, labels.limit(0), "toxic", 100).count() == 0


def test_sample_has_about_the_size_asked_for(spark):
    documents = spark.range(20_000).selectExpr("id AS doc_id", "'word' AS text")
    labels = spark.range(20_000).selectExpr("id AS doc_id", "1 AS toxic")
    assert 1_800 < _labelled(documents, labels, "toxic", 2_000).count() < 2_200
