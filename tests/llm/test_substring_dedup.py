"""Repeated passages, against a search of every window.  All texts are made up."""

from __future__ import annotations

import random

import pytest

from starmart.llm import substring_dedup
from starmart.llm.substring_dedup import SuffixAutomaton, remove_repeats


def plain_removal(rows, window):
    """Kept words of each (doc_id, text), every window looked up among all earlier ones."""
    seen, kept = set(), {}
    for doc_id, text in sorted(rows, key=lambda row: row[0]):
        words = (text or "").split()
        gone = set()
        for start in range(len(words) - window + 1):
            key = tuple(words[start:start + window])
            if key in seen:
                gone.update(range(start, start + window))
            seen.add(key)
        kept[doc_id] = (len(words), len(gone),
                        [word for at, word in enumerate(words) if at not in gone])
    return kept


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(11)
    text = lambda size: [draw.choice("abcdefgh") + draw.choice("xyzé") for _ in range(size)]
    shared = [text(size) for size in (20, 21, 45, 60, 19)]
    documents = []
    for _ in range(60):
        parts = [text(draw.randrange(30))]
        for _ in range(draw.randrange(4)):
            passage = draw.choice(shared)
            start = draw.randrange(5)
            parts += [passage[start:], text(draw.randrange(6))]
        documents.append(" ".join(word for part in parts for word in part))
    documents += [documents[3], documents[3], "a " * 70, "a b " * 40, None, "", "short one",
                  "\n".join(shared[3]) + "\t" + " ".join(shared[3])]
    return [(100 - i, text) for i, text in enumerate(documents)]


@pytest.mark.parametrize("frequent", [1000, 3])
def test_matches_a_search_of_every_window(spark, rows, monkeypatch, frequent):
    monkeypatch.setattr(substring_dedup, "FREQUENT", frequent)
    df = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = {row.doc_id: row for row in remove_repeats(df).collect()}
    expected = plain_removal(rows, 20)
    assert len(found) == len(rows)
    for doc_id, text in rows:
        n_words, n_removed, kept = expected[doc_id]
        assert (found[doc_id].n_words, found[doc_id].n_removed) == (n_words, n_removed)
        assert found[doc_id].text == (" ".join(kept) if n_removed else text)
    assert sum(row.n_removed for row in found.values()) > 500


def test_odd_rows_and_columns(spark):
    passage = " ".join(f"w{i}" for i in range(25))
    rows = [(1, passage, 3), (1, passage, 4), (None, passage, 5), (2, "new " + passage, 6)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, key int")
    out = remove_repeats(df)
    assert out.columns == ["doc_id", "text", "key", "n_words", "n_removed"]
    assert sorted(map(tuple, out.collect()), key=lambda row: row[2]) == [
        (1, passage, 3, 25, 0), (1, passage, 4, 25, 0), (None, "", 5, 25, 25), (2, "new", 6, 26, 25)]
    assert remove_repeats(df.limit(0)).count() == 0


def test_automaton_knows_exactly_the_substrings_added():
    draw = random.Random(4)
    for _ in range(100):
        texts = ["".join(draw.choices("abc", k=draw.randrange(12))) for _ in range(4)]
        automaton = SuffixAutomaton()
        for text in texts[:3]:
            automaton.add(list(text))
        for end, length in enumerate(automaton.matching_statistics(list(texts[3])), 1):
            longest = max(size for size in range(end + 1)
                          if any(texts[3][end - size:end] in text for text in texts[:3]))
            assert length == longest
