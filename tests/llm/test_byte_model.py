"""Likelihood of texts against a plain PPM over dictionaries."""

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from starmart.llm import byte_model
from starmart.llm.byte_model import ORDER, _marked_words, score_documents, train_byte_model

LOWER = str.maketrans({chr(code): chr(code + 32) for code in range(65, 91)})
TEXTS = ["The cat sat on the mat. The cat ran.", "Der Hund lief über die Straße",
         "the the the\tthe", "", None, "a \n b", "The cat sat on the mat. The cat ran."]


def tokens(text):
    return re.findall("[^\x20\x09-\x0D]+", (text or "").translate(LOWER))


def symbols(text):
    """Bytes of the words with one space between them, and the end."""
    words = "".join(" " + word for word in tokens(text)).encode()
    return [*words, 0xFE]


class PlainModel:
    def __init__(self, texts):
        self.following = defaultdict(Counter)
        for text in texts:
            past = [0xFF] * ORDER
            for symbol in symbols(text):
                for order in range(ORDER + 1):
                    self.following[tuple(past[len(past) - order:])][symbol] += 1
                past.append(symbol)

    def probability(self, past, symbol):
        ruled_out, share = set(), 1.0
        for order in range(ORDER, -1, -1):
            counts = self.following.get(tuple(past[len(past) - order:]))
            if not counts:
                continue
            left = {key: n for key, n in counts.items() if key not in ruled_out}
            if not left:
                continue
            total = sum(left.values()) + len(left)
            if symbol in left:
                return share * left[symbol] / total
            share *= len(left) / total
            ruled_out |= set(left)
        return share / (256 - len(ruled_out))

    def score(self, text):
        past, total = [0xFF] * ORDER, 0.0
        for symbol in symbols(text):
            total += math.log10(self.probability(past, symbol))
            past.append(symbol)
        return total


@pytest.mark.parametrize("training", [TEXTS, TEXTS[:2], [""], []])
def test_scores_equal_the_plain_model(spark, training):
    rows = [(number, text, "x") for number, text in enumerate(TEXTS + ["Zebra 7 über the cat"])]
    documents = spark.createDataFrame(rows + rows[:1], "doc_id int, text string, score string")
    learned = spark.createDataFrame([(text,) for text in training], "text string")
    found = score_documents(documents, learned).collect()
    assert len(found) == len(rows) + 1

    model = PlainModel(training)
    counts = Counter(word for text in training for word in [*tokens(text), None])
    for row in found:
        words = [*tokens(rows[row.doc_id][1]), None]
        base = sum(math.log10((counts[word] + 1) / (counts.total() + len(counts) + 1))
                   for word in words)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (
            len(words), sum(counts[word] > 0 for word in words), counts.total())
        assert row.base_score == pytest.approx(base)
        assert row.score == pytest.approx(model.score(rows[row.doc_id][1]))


@pytest.mark.parametrize("bits", [0, 3, 5])
def test_rare_contexts_count_in_full(spark, monkeypatch, bits):
    """Scores don't depend on which contexts are frequent enough to go to every task."""
    monkeypatch.setattr(byte_model, "SHARE_BITS", bits)
    texts = [*TEXTS, "Zebra 7 über the cat", "the the"]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    learned = spark.createDataFrame([(text,) for text in TEXTS], "text string")
    model = PlainModel(TEXTS)
    found = {row.doc_id: row.score for row in score_documents(documents, learned).collect()}
    assert found == pytest.approx({at: model.score(text) for at, text in enumerate(texts)})


def test_next_bytes_add_up_to_one(spark):
    """Every byte that can follow a context, unseen ones included, shares one probability."""
    learned = spark.createDataFrame([(text,) for text in TEXTS], "text string")
    model = train_byte_model(learned)
    for past in (b"e cat", b"zzzzz", b"t the", b"zz \xc3\xbc"):
        context = sum(byte << 8 * place for place, byte in enumerate(past))
        runs = np.array([symbol << 8 * ORDER | context for symbol in range(255)], np.uint64)
        total = (10 ** model._costs(runs)).sum()
        assert total == pytest.approx(1, abs=1 / 200)   # the mark before a text never follows


def test_long_texts_are_scored_in_blocks(spark):
    model = train_byte_model(spark.createDataFrame([(text,) for text in TEXTS], "text string"))
    words = _marked_words(pa.array(["the cat ran " * 50, "", "über"]))
    assert model.score(words, block=7) == pytest.approx(model.score(words))


def test_empty_table(spark):
    documents = spark.createDataFrame([], "doc_id int, text string")
    assert score_documents(documents, documents).isEmpty()
