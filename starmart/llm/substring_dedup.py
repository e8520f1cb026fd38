"""Removal of passages that documents repeat, with suffix automata.

A window of ``window`` words is removed from a document if the same words start
earlier in the corpus.  Automata of the whole corpus would have to meet every
document, so passages are first sorted by anchors:

1. Each window has an anchor, the short run of words in it with the smallest
   hash.  Equal windows have equal anchors, so windows whose anchor occurs
   only once in the corpus are unique and go no further.
2. The windows that share one occurrence of an anchor form a passage.  Equal
   passages collapse to the earliest one before the shuffle.
3. The different passages of an anchor meet in one place.  They are streamed, in
   corpus order, through a suffix automaton of the passages before them.  Where
   the matching statistics reach the window length, the window is a repeat.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.simhash_dedup import text_key
from starmart.session import run_dir

# Words of an anchor.
ANCHOR = 5
# Passages of an anchor that occurs more often are cut into single windows, which
# meet by their words instead, so no place has to hold all that surrounds it.
FREQUENT = 1000
PASSAGE = pa.schema([("meet", pa.int64()), ("passage", pa.binary()), ("order", pa.int64()),
                     ("key", pa.int64()), ("doc", pa.int64()), ("begin", pa.int64())])
FIRST = pa.schema([(name, pa.int64()) for name in ("doc", "order", "key", "start", "count")])
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def split_words(text: str | None) -> list[bytes]:
    """Words of a text between ASCII white space, unchanged, as UTF-8."""
    return text.encode("utf-8", "surrogatepass").split() if text else []


def anchors(words: list[bytes], window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first window and number of windows of every anchor, in text order."""
    if len(words) < window:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    size = min(ANCHOR, window)
    hashes = np.fromiter(map(zlib.crc32, words), np.uint64, len(words))
    runs = np.zeros(len(words) - size + 1, np.uint64)
    for offset in range(size):
        runs = (runs ^ (runs >> np.uint64(29))) * _FACTOR + hashes[offset:offset + len(runs)]
    runs = (runs ^ (runs >> np.uint64(32))) * _FACTOR
    places = _lowest(runs, window - size + 1)
    first = np.flatnonzero(np.diff(places, prepend=-1))
    return runs[places[first]].view(np.int64), first, np.diff(first, append=len(places))


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """Place of the first smallest value in every run of ``width`` values."""
    places, reach = np.arange(len(values)), 1
    while reach < width:
        step = min(reach, width - reach)
        left, right = places[:-step], places[step:]
        places = np.where(values[left] <= values[right], left, right)
        reach += step
    return places


class SuffixAutomaton:
    """Suffix automaton of several word sequences."""

    def __init__(self):
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]

    def _state(self, following: dict, link: int, length: int) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        return len(self.next) - 1

    def _split(self, state: int, word: bytes, target: int) -> int:
        """The part of ``target`` that is reached from ``state`` in one step."""
        if self.length[target] == self.length[state] + 1:
            return target
        clone = self._state(dict(self.next[target]), self.link[target], self.length[state] + 1)
        self.link[target] = clone
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = clone
            state = self.link[state]
        return clone

    def add(self, words: list[bytes]) -> None:
        """Add all substrings of one more sequence."""
        last = 0
        for word in words:
            if word in self.next[last]:
                last = self._split(last, word, self.next[last][word])
                continue
            new, state = self._state({}, 0, self.length[last] + 1), last
            while state >= 0 and word not in self.next[state]:
                self.next[state][word] = new
                state = self.link[state]
            if state >= 0:
                self.link[new] = self._split(state, word, self.next[state][word])
            last = new

    def matching_statistics(self, words: list[bytes]) -> Iterator[int]:
        """For each word, the length of the longest known substring that ends there."""
        state = length = 0
        for word in words:
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state = self.next[state][word]
                length += 1
            else:
                length = 0
            yield length


def first_windows(passages: list[list[bytes]], window: int) -> Iterator[np.ndarray]:
    """For each passage, which of its windows are in none of the passages before it."""
    automaton = SuffixAutomaton()
    for number, words in enumerate(passages):
        known = np.fromiter(automaton.matching_statistics(words), np.int64, len(words))
        if number + 1 < len(passages):
            automaton.add(words)
        yield known[window - 1:] < window


def _runs(flags: np.ndarray) -> list[tuple[int, int]]:
    """(start, length) of each run of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], flags.astype(np.int8), [0]])))
    return [(int(a), int(b - a)) for a, b in zip(edges[::2], edges[1::2])]


def remove_repeats(documents: DataFrame, window: int = 20) -> DataFrame:
    """Documents without the passages that start earlier in the corpus.

    ``documents`` has doc_id and text.  Returns their columns, with the kept words
    joined by one space as ``text`` where anything was removed, plus n_words and
    n_removed.  Earlier means a smaller doc_id, or an earlier place in the same
    document; documents without id come last.  Rows that repeat an id and a text
    are one document and give equal results.  Null texts have no words.
    """
    spark = documents.sparkSession
    folder = run_dir(spark, "repeats")
    # Both joins below need these rows by ``doc``, so they are shuffled only once.  Two
    # documents with the same hash would only share their lists of anchors to look at.
    keyed = documents.select(
        F.struct(*documents.columns).alias("row"),
        F.coalesce("doc_id", F.lit(2**63 - 1)).alias("order"),
        text_key(F.col("doc_id"), F.col("text")).alias("key")).withColumn(
        "doc", F.xxhash64("order", "key"))

    def list_anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [np.unique(anchors(split_words(text), window)[0], return_counts=True)
                     for text in batch["text"]]
            yield pd.DataFrame({
                "doc": np.repeat(batch["doc"].to_numpy(), [len(one) for one, _ in found]),
                "anchor": np.concatenate([one for one, _ in found]),
                "n": np.concatenate([times for _, times in found])})

    keyed.select("doc", "row.text").mapInPandas(
        list_anchors, "doc bigint, anchor bigint, n bigint").write.parquet(f"{folder}/anchors")
    held = spark.read.parquet(f"{folder}/anchors")
    times = held.groupBy("anchor").agg(F.sum("n").alias("n")).where("n > 1")
    held.select("doc", "anchor").join(times, "anchor").groupBy("doc").agg(
        F.collect_list("anchor").alias("anchors"),
        F.collect_list(F.when(F.col("n") > FREQUENT, F.col("anchor"))).alias("frequent")
    ).write.parquet(f"{folder}/repeated")
    repeated = spark.read.parquet(f"{folder}/repeated")

    first = _first_windows(keyed.join(repeated, "doc"), window)
    marked = keyed.join(repeated.select("doc", "anchors"), "doc", "left").join(first, "doc", "left")
    own = F.filter("first", lambda run: (run["order"] == F.col("order"))
                   & (run["key"] == F.col("key")))
    kept = marked.select("row", _cut(F.col("row.text"), F.col("anchors"), own, window)
                         .alias("found"))
    columns = [F.when(F.col("found.n_removed") > 0, F.col("found.text")).otherwise(
        F.col("row.text")).alias("text") if name == "text" else F.col("row")[name].alias(name)
        for name in documents.columns if name not in ("n_words", "n_removed")]
    return kept.select(*columns, "found.n_words", "found.n_removed")


def _first_windows(documents: DataFrame, window: int) -> DataFrame:
    """By ``doc``, runs of windows with a repeated anchor that start nowhere earlier."""
    def cut_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            earliest: dict[tuple[int, bytes], tuple] = {}
            texts = batch.column("row").field("text").to_pylist()
            columns = [batch.column(name).to_pylist() for name in ("order", "key", "doc")]
            lists = [batch.column(name) for name in ("anchors", "frequent")]
            for at, (text, *document) in enumerate(zip(texts, *columns)):
                words = split_words(text)
                hashes, starts, counts = anchors(words, window)
                wanted, frequent = (column[at].values.to_numpy() for column in lists)
                single = np.isin(hashes, frequent)
                for chosen in np.flatnonzero(np.isin(hashes, wanted)):
                    start, count = int(starts[chosen]), int(counts[chosen])
                    step = 1 if single[chosen] else count
                    for begin in range(start, start + count, step):
                        passage = b" ".join(words[begin:begin + step + window - 1])
                        meet = _signed_hash(passage) if single[chosen] else int(hashes[chosen])
                        place = (*document, begin)
                        if place < earliest.get((meet, passage), (float("inf"),)):
                            earliest[meet, passage] = place
            rows = [(*group, *place) for group, place in earliest.items()]
            yield _record_batch(rows, PASSAGE)

    def find_first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = batch.column("passages")
            texts = groups.flatten().field("passage").to_pylist()
            places = groups.flatten().field("place").flatten()
            places = list(zip(*(part.to_pylist() for part in places)))
            ends = np.cumsum(groups.value_lengths().to_numpy())
            rows = []
            for begin, end in zip([0, *ends[:-1].tolist()], ends.tolist()):
                if end - begin == 1:
                    order, key, doc, at = places[begin]
                    rows.append((doc, order, key, at, texts[begin].count(b" ") + 2 - window))
                    continue
                sequence = sorted(range(begin, end), key=places.__getitem__)
                words = [texts[number].split() for number in sequence]
                for number, new in zip(sequence, first_windows(words, window)):
                    order, key, doc, at = places[number]
                    rows += [(doc, order, key, at + start, count) for start, count in _runs(new)]
            yield _record_batch(rows, FIRST)

    # Equal passages of a batch are already one row, and the rows of a meeting place are
    # dealt out once for both groupings.
    passages = documents.mapInArrow(cut_passages, "meet bigint, passage binary, order bigint, "
                                                  "key bigint, doc bigint, begin bigint")
    parts = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    together = passages.repartition(parts, "meet").groupBy("meet", "passage").agg(
        F.min(F.struct("order", "key", "doc", "begin")).alias("place")).groupBy("meet").agg(
        F.collect_list(F.struct("passage", "place")).alias("passages"))
    new = together.select("passages").mapInArrow(
        find_first, "doc bigint, order bigint, key bigint, start bigint, count bigint")
    return new.groupBy("doc").agg(
        F.collect_list(F.struct("order", "key", "start", "count")).alias("first"))


def _record_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * len(schema)
    return pa.RecordBatch.from_arrays(
        [pa.array(column, field.type) for column, field in zip(columns, schema)], schema=schema)


def _signed_hash(data: bytes) -> int:
    value = xxhash.xxh64_intdigest(data)
    return value - 2**64 if value >= 2**63 else value


def _cut(text: Column, repeated: Column, first: Column, window: int) -> Column:
    """Drop the words of windows with a repeated anchor that are not first."""
    @F.pandas_udf("text string, n_words bigint, n_removed bigint")
    def cut(texts: pd.Series, repeated: pd.Series, first: pd.Series) -> pd.DataFrame:
        rows = []
        for content, wanted, starts in zip(texts, repeated, first):
            words = split_words(content)
            if wanted is None:
                rows.append((None, len(words), 0))
                continue
            hashes, begins, counts = anchors(words, window)
            edges = np.zeros(len(words) + 1, np.int64)
            chosen = np.isin(hashes, wanted)
            drop = np.zeros(len(words), bool)
            for begin, count in zip(begins[chosen], counts[chosen]):
                drop[begin:begin + count] = True
            for run in starts if starts is not None else ():
                drop[run["start"]:run["start"] + run["count"]] = False
            begins = np.flatnonzero(drop)
            np.add.at(edges, begins, 1)
            np.add.at(edges, begins + window, -1)
            covered = np.cumsum(edges[:-1]) > 0
            kept = b" ".join(word for word, gone in zip(words, covered.tolist()) if not gone)
            rows.append((kept.decode("utf-8", "surrogatepass"), len(words), int(covered.sum())))
        return pd.DataFrame(rows, columns=["text", "n_words", "n_removed"])

    return cut.asNondeterministic()(text, repeated, first)
