"""Character models: probabilities, held-out accuracy and rejection.  All texts are made up."""

from __future__ import annotations

import random

import numpy as np
import pytest

from starmart.llm.language_id import (
    SYMBOLS,
    identify_language,
    keep_identified,
    sequences,
    train_language_models,
)

SYLLABLES = {"aa": ["ba", "lo", "mi", "na", "ta"], "bb": ["str", "ung", "ich", "öt", "ver"],
             "cc": ["ква", "лон", "ми", "ост", "ра"]}


def texts(seed, count):
    draw = random.Random(seed)
    return [(name, " ".join("".join(draw.choices(parts, k=draw.randrange(1, 4)))
                            for _ in range(draw.randrange(4, 60))))
            for name, parts in SYLLABLES.items() for _ in range(count)]


@pytest.fixture(scope="module")
def models(spark):
    rows = texts(1, 60) + [(None, "zzz"), ("aa", None), ("bb", "")]
    return train_language_models(spark.createDataFrame(rows, "lang string, text string"))


def test_held_out_texts_get_their_language(spark, models):
    df = spark.createDataFrame(texts(2, 40), "lang string, text string")
    rows = df.select("lang", identify_language(df["text"], models, spark).alias("x")).collect()
    assert sum(row.lang == row.x.lang_pred for row in rows) >= 0.99 * len(rows)
    assert all(0 <= row.x.score <= 1 for row in rows)
    assert sum(row.x.accepted for row in rows) >= 0.99 * len(rows)


def test_odd_texts(spark, models):
    odd = [None, "", "12 34 !?", "q" * 500, "ba" * 900_000]
    df = spark.createDataFrame([(t,) for t in odd], "text string")
    found = [row[0] for row in df.select(identify_language(df["text"], models, spark)).collect()]
    assert [f.lang_pred for f in found[:3]] == ["und"] * 3
    assert [f.score for f in found[:3]] == [0.0] * 3
    assert [f.accepted for f in found] == [False, False, False, False, found[4].accepted]
    assert found[4].lang_pred == "aa"


def test_probabilities_after_a_context_sum_to_one(models):
    for model in models.models:
        context = next(sequences("balo"))[-1] >> 6
        following = (np.uint32(context) << 6) + np.arange(SYMBOLS, dtype=np.uint32)
        assert np.exp(model.log_prob(following)).sum() == pytest.approx(1)


def test_long_texts_give_the_same_sequences_in_blocks(monkeypatch):
    text = "Ab, c -- dé. " * 50
    whole = np.concatenate(list(sequences(text)))
    monkeypatch.setattr("starmart.llm.language_id.CHARACTER_BLOCK", 7)
    assert np.array_equal(np.concatenate(list(sequences(text))), whole)


def test_rejected_documents_go_and_columns_stay(spark):
    rows = [(i, lang, text, 0.5) for i, (lang, text) in enumerate(texts(3, 30))]
    df = spark.createDataFrame(rows + [(900, "aa", "?!", 1.0), (901, None, None, 1.0)],
                               "doc_id int, lang string, text string, score double")
    kept = keep_identified(df, df)
    assert kept.columns == df.columns
    assert {row.doc_id for row in kept.collect()} == {row[0] for row in rows}
    assert keep_identified(df, df.limit(0)).count() == 0
