"""Phrases of two to four words that occur together more often than apart.

Counts of words and phrases are kept as two stored streams: one in prefix order, where a
phrase stands beside its first words, and one in suffix order, where it stands beside its
last ones.  Merge joins run through them in step and find for every phrase the counts of
the parts on either side of each cut, and of the phrases that extend it.

Only phrases that can reach the lowest count are written out at all.  For that, earlier
passes add up runs of two and then three words in a fixed number of slots.  A phrase needs
every shorter run in it to lie in a slot with enough occurrences.  Slots are shared, so a
rare phrase can pass; it goes when the phrases themselves are counted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.word_bytes import Words, binary_values, split_words, text_slices
from starmart.session import run_dir

SPACES = b" \t"
BREAKS = b"\n\x0b\x0c\r.,;:!?"
LONGEST = 4
SLOT_BITS = 26
UNKNOWN = "und"
# Decimals, since the products may pass 64 bits.
SCORE = ("(cast(a AS decimal(20, 0)) * 2000000) div "
         "(cast(l AS decimal(20, 0)) + cast(r AS decimal(20, 0)))")

_ODD = 0x9E3779B97F4A7C15
_POWERS = np.cumprod(np.full(64, _ODD, np.uint64))


def _codes(words: Words, language: str) -> np.ndarray:
    """A number for each word of a language, the same wherever it stands."""
    place = np.arange(len(words.data)) - np.repeat(words.starts[:-1], np.diff(words.starts))
    mixed = (words.data.astype(np.uint64) + np.uint64(1)) * _POWERS[place % 64] \
        + place.astype(np.uint64)
    code = np.add.reduceat(mixed, words.starts[:-1])
    seed = sum(byte * 257 ** at for at, byte in enumerate(language.encode())) % 2 ** 64
    return (code ^ (code >> np.uint64(29))) * np.uint64(_ODD) + np.uint64(seed)


def _runs(words: Words, language: str, reached: list[np.ndarray]
          ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Runs of two, three and more words that may be frequent: where they start, their slots.

    ``reached`` has the frequent slots of runs of two, three, ... words.  A longer run is
    given if both runs with one word less are; the first size without an entry is the last.
    """
    codes = _codes(words, language)
    first = np.flatnonzero(words.joined)
    for size in range(2, len(reached) + 3):
        code = codes[first]
        for at in range(1, size):
            code = (code ^ (code >> np.uint64(31))) * np.uint64(_ODD) + codes[first + at]
        slots = ((code * np.uint64(_ODD)) >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
        if size - 2 < len(reached):
            bits = reached[size - 2][slots >> 5] >> (slots & 31).astype(np.uint32)
            first, slots = first[bits & 1 == 1], slots[bits & 1 == 1]
        yield first, slots
        first = first[:-1][np.diff(first) == 1]


def _by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, Words]]:
    for batch in batches:
        for name in pc.unique(batch.column("lang")).to_pylist():
            rows = batch.filter(pc.equal(batch.column("lang"), name))
            for part in text_slices(rows, "text"):
                words = split_words(part.column("text"), SPACES, BREAKS)
                if len(words.joined):
                    yield name, words


def frequent_slots(texts: DataFrame, least: int, shorter: list[np.ndarray]) -> np.ndarray:
    """One bit per slot: whether at least ``least`` runs of words fall in it.

    Runs are one word longer than the last of ``shorter``, the slots found before.  What
    comes to the driver is 2 ** SLOT_BITS bits at most, for any corpus.
    """
    shared = texts.sparkSession.sparkContext.broadcast(shorter)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, words in _by_language(batches):
            *_, (_, slots) = _runs(words, name, shared.value)
            slots = np.sort(slots)
            first = np.flatnonzero(np.diff(slots, prepend=-1))
            yield pa.RecordBatch.from_pydict({
                "slot": slots[first].astype(np.int32),
                "n": np.diff(first, append=len(slots)).astype(np.int64)})

    full = texts.mapInArrow(count, "slot int, n bigint").groupBy("slot").agg(
        F.sum("n").alias("n")).where(F.col("n") >= least)
    packed = full.groupBy(F.shiftright("slot", 5).alias("at")).agg(
        F.expr("bit_or(shiftleft(1L, slot % 32))").alias("bits")).toArrow()
    bits = np.zeros(1 << SLOT_BITS - 5, np.uint32)
    bits[packed.column("at").to_numpy()] = packed.column("bits").to_numpy().astype(np.uint32)
    return bits


def _gather(words: Words, first: np.ndarray, size: int) -> pa.Array:
    """The phrases of ``size`` words that start at the words ``first``."""
    start = words.starts[first]
    lengths = words.starts[first + size] - start
    ends = np.cumsum(lengths)
    at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(start - ends + lengths, lengths)
    return binary_values(words.data[at], np.concatenate([[0], ends]))


def count_phrases(texts: DataFrame, least: int) -> DataFrame:
    """Words and phrases that occur ``least`` times: lang, phrase, words, f.

    ``texts`` has ``lang`` and ``text`` without nulls.  A row with no phrase and 0 words
    gives the number of all words of its language.  Each word is followed by one space.
    """
    reached: list[np.ndarray] = []
    for _ in range(2, LONGEST):
        reached = [*reached, frequent_slots(texts, least, reached)]
    shared = texts.sparkSession.sparkContext.broadcast(reached)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, words in _by_language(batches):
            yield _tally(name, 0, pa.array([b""], pa.large_binary()), len(words.joined))
            yield _tally(name, 1, binary_values(words.data, words.starts))
            for size, (first, _) in enumerate(_runs(words, name, shared.value), 2):
                yield _tally(name, size, _gather(words, first, size))

    counted = texts.mapInArrow(count, "lang string, phrase string, words int, f bigint")
    return counted.groupBy("lang", "phrase", "words").agg(F.sum("f").alias("f")).where(
        (F.col("f") >= least) | (F.col("words") == 0))


def _tally(language: str, size: int, phrases: pa.Array, times: int = 1) -> pa.RecordBatch:
    counts = pc.value_counts(phrases)
    rows = len(counts)
    return pa.RecordBatch.from_arrays(
        [pa.array([language] * rows, pa.string()),
         counts.field(0).cast(pa.binary()).cast(pa.string()),
         pa.array(np.full(rows, size, np.int32)), pc.multiply(counts.field(1), times)],
        ["lang", "phrase", "words", "f"])


def collocations(documents: DataFrame, least: int = 30, covered: int = 80,
                 top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language by how much their parts belong together.

    Reads ``lang`` (null: ``und``) and ``text`` (null: empty) of ``documents``; repeated rows
    count each time.  A phrase has two to four words, A to Z in lower case, with no
    punctuation or line break between them, and occurs ``a >= least`` times.  Cut in two,
    it scores ``2000000 * a / (l + r)``, rounded down, with ``l`` and ``r`` the counts of its
    parts; its lowest cut counts, the earliest on a tie.  Phrases found inside a longer one
    with at least ``covered`` percent of their count are left out.

    Returns lang, rank, phrase, a, l, r, n (words of the language) and score; no rows
    without texts.
    """
    texts = documents.select(
        F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN)).alias("lang"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    spark = documents.sparkSession
    folder = run_dir(spark, "phrases")
    count_phrases(texts, least).write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")
    phrases = counts.where("words > 1")

    # Each phrase at each cut: its first words in prefix order, its last words in suffix order.
    cuts = phrases.select("lang", "phrase", F.col("f").alias("a"),
                          F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    cuts = cuts.withColumn("head", F.expr("substring_index(phrase, ' ', k) || ' '")).withColumn(
        "tail", F.expr("substring(phrase, length(head) + 1)"))
    parts = counts.where("words > 0")
    by_prefix = parts.select("lang", F.col("phrase").alias("head"), F.col("f").alias("l"))
    by_suffix = parts.select("lang", F.col("phrase").alias("tail"), F.col("f").alias("r"))
    cuts = cuts.join(by_prefix.hint("merge"), ["lang", "head"]).join(
        by_suffix.hint("merge"), ["lang", "tail"])
    lowest = cuts.withColumn("score", F.expr(SCORE)).groupBy("lang", "phrase", "a").agg(
        F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    # A phrase inside a longer one is also inside one that has a single word more, and at
    # least as often; so its neighbours in the two streams are enough.
    longer = phrases.where("words > 2")
    inner = longer.select("lang", "f", F.explode(F.array(
        F.expr("substring_index(phrase, ' ', words - 1) || ' '"),
        F.expr("substring(phrase, instr(phrase, ' ') + 1)"))).alias("phrase"))
    extended = inner.groupBy("lang", "phrase").agg(F.max("f").alias("extension"))
    kept = lowest.join(extended.hint("merge"), ["lang", "phrase"], "left").where(
        "extension IS NULL OR 100 * extension < %d * a" % covered)

    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), F.col("phrase"))
    ranked = kept.withColumn("phrase", F.expr("substring(phrase, 1, length(phrase) - 1)")) \
        .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    totals = counts.where("words = 0").select("lang", F.col("f").alias("n"))
    return ranked.join(totals, "lang").select(
        "lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n",
        "cut.score")
