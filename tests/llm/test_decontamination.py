"""Benchmark passages in documents, against a search that tries every position.  All texts are made up."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from starmart.llm import decontamination
from starmart.llm.decontamination import contamination, drop_contaminated, split_words

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_words(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return WORD.findall(lowered)


def plain_search(text, items, window=10):
    words, hit, found = plain_words(text), set(), set()
    for name, content in items:
        item = plain_words(content)
        size = min(window, len(item))
        patterns = {tuple(item[i:i + size]) for i in range(len(item) - size + 1)} if item else ()
        for start in range(len(words) - size + 1):
            if tuple(words[start:start + size]) in patterns:
                hit.update(range(start, start + size))
                found.add(str(name))
    return len(words), len(hit), sorted(found)


@pytest.fixture(scope="module")
def tables():
    draw = random.Random(5)
    vocabulary = ["a", "B", "é1", "the", "of", "x9", "Ärger", "it's"]
    text = lambda size: " ".join(draw.choice(vocabulary) for _ in range(size))
    items = [(i, text(size)) for i, size in enumerate([30, 12, 10, 9, 3, 25])]
    items += [(6, None), (7, ""), (8, "?!"), (1, items[1][1])]
    documents = [(i, text(draw.randrange(80))) for i in range(40)]
    documents += [(100 + i, f"{text(20)}... {items[i][1].upper()} {text(5)}") for i in range(6)]
    documents += [(200, None), (201, ""), (202, " - "), (200, text(500)), (None, items[0][1])]
    return items, documents


@pytest.mark.parametrize("block_bytes", [4_000_000, 60])
def test_matches_a_search_of_every_position(spark, tables, monkeypatch, block_bytes):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block_bytes)
    items, documents = tables
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    df = spark.createDataFrame(documents, "doc_id int, text string")
    rows = df.select("doc_id", "text", contamination(benchmark, F.col("text")).alias("f")).collect()
    assert len(rows) == len(documents)
    for row in rows:
        covered = sum(span["end"] - span["start"] for span in row.f.spans)
        assert (row.f.n_words, covered, row.f.item_ids) == plain_search(row.text, items)


def test_clean_documents_stay_whole_and_hit_ones_go(spark):
    passage = "one two three four five six seven eight nine ten eleven"
    benchmark = spark.createDataFrame([(1, passage)], "item_id int, text string")
    df = spark.createDataFrame(
        [(1, "Zero, " + passage, 5), (2, "one two three", 6), (3, None, 7)],
        "doc_id int, text string, found int")
    kept = drop_contaminated(df, benchmark)
    assert kept.columns == df.columns
    assert sorted(kept.collect()) == [(2, "one two three", 6), (3, None, 7)]
    assert drop_contaminated(df, benchmark.limit(0)).count() == 3
    assert drop_contaminated(df.limit(0), benchmark).count() == 0


def test_words_fold_ascii_capitals_only():
    assert split_words("It's ÉTÉ-42") == ["it".encode(), b"s", "ÉtÉ".encode(), b"42"]
