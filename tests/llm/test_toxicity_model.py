"""Toxicity on held-out texts.  The texts and their insults are made up for the test."""

from __future__ import annotations

import random

from starmart.llm import toxicity_model
from starmart.llm.toxicity_model import (
    FEATURES,
    FeatureReader,
    learn_lexicon,
    train_toxicity_model,
)

INSULTS = ["zorgface", "blurgh", "snarfling"]


def texts(seed, count):
    draw = random.Random(seed)
    for at in range(count):
        words = ["".join(draw.choices("abdeilnorst", k=draw.randrange(2, 8)))
                 for _ in range(draw.randrange(5, 60))]
        toxic = at % 5 == 0
        for _ in range(draw.randrange(1, 4) if toxic else 0):
            words.insert(draw.randrange(len(words)), draw.choice(INSULTS))
        yield " ".join(words), int(toxic)


def test_held_out_texts_and_odd_rows(spark):
    rows = list(texts(1, 500)) + [(None, 1), ("no label", None)]
    model = train_toxicity_model(spark.createDataFrame(rows, "text string, toxic int"))
    assert set(INSULTS) <= model.lexicon
    df = spark.createDataFrame(list(texts(2, 300)) + [(None, 0), ("", 0), ("ok " * 300_000, 0)],
                               "text string, toxic int")
    scored = model.score(df)
    assert scored.columns == ["text", "toxic", "toxicity"]
    found = scored.collect()
    assert len(found) == 303 and all(0 <= row.toxicity <= 1 for row in found)
    assert sum((row.toxicity >= 0.3) == (row.toxic == 1) for row in found) >= 0.97 * len(found)


def test_texts_that_calibrate_do_not_reach_the_lexicon(spark, monkeypatch):
    seen = []

    def learn(rows):
        seen.append(set(rows["text"]))
        return learn_lexicon(rows)

    monkeypatch.setattr(toxicity_model, "learn_lexicon", learn)
    rows = list(texts(1, 500))
    train_toxicity_model(spark.createDataFrame(rows, "text string, toxic int"))
    assert len({text for text, _ in rows} - set.union(*seen)) == 167


def test_labels_that_are_all_alike_give_their_share(spark):
    df = spark.createDataFrame([("a b", 1), ("c", 1)], "text string, toxic int")
    assert [row.toxicity for row in train_toxicity_model(df).score(df).collect()] == [1.0, 1.0]
    empty = train_toxicity_model(df.limit(0)).score(df)
    assert [row.toxicity for row in empty.collect()] == [0.0, 0.0]


def test_features_see_disguised_words_and_second_persons():
    read = FeatureReader(frozenset(["zorgface", "snar*"]))
    found = dict(zip(FEATURES, read("YOU z0rgf4ce! you zorgface snarfling")))
    assert (found["hits"], found["stems"], found["near_person"]) == (1, 1, 1)
    assert found["disguised_hits"] == 1 and found["words"] == 5
    assert set(read(None)) == {0.0}
