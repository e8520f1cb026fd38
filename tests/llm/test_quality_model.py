"""The byte network: slopes, whole texts and held-out accuracy.  All texts are made up."""

from __future__ import annotations

import random

import numpy as np
import pytest

from starmart.llm.quality_model import (
    CHUNK,
    ByteNetwork,
    chunks,
    quality_score,
    train_quality_model,
    training_passages,
)


def texts(seed, count):
    draw = random.Random(seed)
    for at in range(count):
        words = ["".join(draw.choices("abdeilnorst", k=draw.randrange(2, 8)))
                 for _ in range(draw.randrange(20, 400))]
        good = at % 4 > 0
        yield (" " if good else "!! ").join(w if good else w.upper() for w in words), int(good)


def test_chunks_cover_every_byte():
    for size in (0, 1, CHUNK - 1, CHUNK, CHUNK + 1, 5000):
        parts = chunks("x" * size)
        assert parts.shape[1] == CHUNK and len(parts) >= 1
        step = 384
        seen = np.zeros(len(parts) * CHUNK + 1, bool)
        for at, part in enumerate(parts):
            seen[at * step:at * step + CHUNK] |= part > 0
        assert seen.sum() == size


def test_a_short_cue_counts_the_same_at_every_byte():
    network = ByteNetwork()
    found = [network.pool(chunks(" " * (40 + shift) + "!! SPAM!" + " " * 40))[0]
             for shift in range(8)]
    assert np.allclose(found, found[0])


def test_slopes_match_finite_differences():
    network = ByteNetwork()
    network.filters = network.filters.astype(np.float64)
    parts, labels = [chunks("some text " * 70), chunks("OTHER!! " * 9)], np.array([1.0, 0.0])

    def loss():
        features = np.array([network.pool(part)[0].mean(axis=0) for part in parts])
        chance = 1 / (1 + np.exp(-(features @ network.weights + network.bias)))
        return -np.log(np.where(labels == 1, chance, 1 - chance)).mean()

    slopes = network._slopes(parts, labels)
    place = np.unravel_index(np.abs(slopes[0]).argmax(), slopes[0].shape)
    for values, slope, at in ((network.filters, slopes[0], place), (network.weights, slopes[1], 3)):
        before, values[at] = values[at], values[at] + 1e-6
        higher = loss()
        values[at] = before - 1e-6
        assert slope[at] == pytest.approx((higher - loss()) / 2e-6, rel=1e-3, abs=1e-7)
        values[at] = before


def test_held_out_texts_and_odd_rows(spark):
    rows = list(texts(1, 400)) + [(None, 1), ("unlabelled", None)]
    model = train_quality_model(spark.createDataFrame(rows, "text string, quality int"))
    odd = [(None, 9), ("", 9), ("long " * 200_000, 9)]
    df = spark.createDataFrame(list(texts(2, 200)) + odd, "text string, quality int")
    found = df.select("quality", quality_score(df["text"], model, spark).alias("score")).collect()
    assert all(0 <= row.score <= 1 for row in found)
    judged = [row for row in found if row.quality != 9]
    assert sum((row.score >= 0.5) == (row.quality == 1) for row in judged) >= 0.97 * len(judged)
    assert train_quality_model(df.limit(0)).probability("any") == 0.5


def test_long_texts_train_from_their_whole_length(spark):
    long = "".join(chr(97 + at // 10_000) for at in range(200_000))
    df = spark.createDataFrame([("short é",), (long,), (None,), ("x" * 20_000,)], "text string")
    short, found, missing, limit = [
        row[0] for row in df.select(training_passages(df["text"])).collect()]
    assert (short, missing, limit) == ("short é", None, "x" * 20_000)
    assert len(found) == 20_000 and len(set(found)) >= 10
    assert found[:2000] == long[:2000] and found[-2000:] == long[-2000:]


def test_labels_of_long_texts_alone_are_enough(spark):
    rows = [(text * (30_000 // len(text) + 1), label) for text, label in texts(3, 60)]
    model = train_quality_model(spark.createDataFrame(rows, "text string, quality int"))
    assert sum((model.probability(text) >= 0.5) == label for text, label in rows) >= 55
