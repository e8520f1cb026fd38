"""Collocations against a plain count of all phrases."""

import random
import re
from collections import Counter

from starmart.llm.phrases import SCORE, collocations

LOWER = str.maketrans({chr(code): chr(code + 32) for code in range(65, 91)})


def expected(rows, least, top):
    counts, totals = {}, Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        known = counts.setdefault(lang, Counter())
        for piece in re.split("[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall("[^\x20\x09]+", piece)
            totals[lang] += len(words)
            known.update(tuple(words[at:at + size]) for size in range(1, 5)
                         for at in range(len(words) - size + 1))
    for lang, known in counts.items():
        found = []
        often = {phrase: n for phrase, n in known.items() if len(phrase) > 1 and n >= least}
        covered = {longer[at:at + size] for longer, n in often.items()
                   for size in range(2, len(longer)) for at in range(len(longer) - size + 1)
                   if 100 * n >= 80 * known[longer[at:at + size]]}
        for phrase, a in often.items():
            if phrase not in covered:
                score, _, left, right = min(
                    (2000000 * a // (known[phrase[:k]] + known[phrase[k:]]), k,
                     known[phrase[:k]], known[phrase[k:]]) for k in range(1, len(phrase)))
                found.append((-score, -a, " ".join(phrase).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1):
            yield lang, rank, phrase.decode(), -a, left, right, totals[lang], -score


def test_equals_plain_count(spark):
    generator = random.Random(2)
    words = ["New", "york", "city", "the", "of", "é", "hall", "a\x00b"]
    rows = [(generator.choice(["en", "de", None]), "".join(
        generator.choice(words) + generator.choice([" ", " ", "  ", "\t", ". ", "\n", ",", ""])
        for _ in range(generator.randrange(60)))) for _ in range(120)]
    rows += [("en", "new york city hall " * 40), ("en", None), ("fr", ""), ("en", "x " * 3000)] * 2
    documents = spark.createDataFrame([(*row, 1) for row in rows], "lang string, text string, n int")
    for least, top in ((5, 2000), (12, 7)):
        found = [tuple(row) for row in collocations(documents, least=least, top=top).collect()]
        assert sorted(found) == sorted(expected(rows, least, top))


def test_scores_are_exact_for_large_counts(spark):
    """The product in the score passes 64 bits long before the counts do."""
    many = 9 * 10 ** 18
    counts = spark.createDataFrame([(many, many, many), (many - 1, many, many)],
                                   "a bigint, l bigint, r bigint")
    assert [row.score for row in counts.selectExpr(f"{SCORE} AS score").collect()] == [
        1000000, 999999]


def test_empty_table(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).isEmpty()
