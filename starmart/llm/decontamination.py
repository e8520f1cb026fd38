"""Benchmark decontamination: finds test passages inside documents.

Documents and benchmark items are compared as sequences of words.  Every run
of ``window`` consecutive words of an item is a pattern (a shorter item is one
pattern), and all patterns are searched at once in the way of Wu and Manber:
a shift table over blocks of two words tells how far the search may skip, the
block that ends a pattern selects the few patterns to try, and a direct
comparison of the words confirms each of them.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Words are runs of digits, letters and non-ASCII characters; A-Z are lower-cased.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32
              for b in range(256))

# Bytes of benchmark text that are searched for together.  Larger benchmarks are
# broadcast and searched in several such blocks, so a search table stays small.
BLOCK_BYTES = 4_000_000

RESULT = "n_words bigint, spans array<struct<start: bigint, end: bigint>>, item_ids array<string>"


def split_words(text: str | None) -> list[bytes]:
    """The lower-cased words of a text, as UTF-8; none for null."""
    return text.encode("utf-8", "surrogatepass").translate(_FOLD).split() if text else []


class PatternSearch:
    """Finds every run of ``length`` item words in a document."""

    def __init__(self, length: int, items: list[tuple[str, list[bytes]]]):
        self.length, self.block = length, min(2, length)
        self.shift: dict[tuple, int] = {}
        self.buckets: dict[tuple, list[tuple[list[bytes], str]]] = defaultdict(list)
        for item_id, words in items:
            for end in range(self.block, len(words) + 1):
                block = tuple(words[end - self.block:end])
                skip = max(length - end, 0)
                self.shift[block] = min(skip, self.shift.get(block, length))
                if skip == 0:
                    self.buckets[block].append((words[end - length:end], item_id))

    def matches(self, words: list[bytes]) -> Iterator[tuple[int, str]]:
        """Start and item of each occurrence, in order of the starts."""
        length, block, shift = self.length, self.block, self.shift
        end, farthest = length, length - block + 1
        while end <= len(words):
            key = tuple(words[end - block:end])
            skip = shift.get(key, farthest)
            if skip == 0:
                found = words[end - length:end]
                for pattern, item_id in self.buckets[key]:
                    if pattern == found:
                        yield end - length, item_id
                skip = 1
            end += skip


def _compile(block: list[tuple[str, bytes]], window: int) -> list[PatternSearch]:
    """One search per pattern length, so short items don't shorten the skips of long ones."""
    by_length = defaultdict(list)
    for name, piece in block:
        words = piece.split()
        by_length[min(window, len(words))].append((name, words))
    return [PatternSearch(length, items) for length, items in sorted(by_length.items())]


def _blocks(benchmark: DataFrame, item_id: str, text: str, window: int) -> Iterator[list]:
    """Benchmark items in lists of at most about BLOCK_BYTES, long items in overlapping parts."""
    block, size = [], 0
    rows = benchmark.select(F.col(item_id).cast("string"), F.col(text)).where(
        F.col(text).isNotNull()).distinct()
    for name, content in rows.toLocalIterator():
        words = split_words(content)
        part = BLOCK_BYTES // 16
        for start in range(0, max(len(words) - window + 1, 1), part):
            piece = b" ".join(words[start:start + part + window - 1])
            if piece:
                block.append((name, piece))
                size += len(piece)
            if size >= BLOCK_BYTES:
                yield block
                block, size = [], 0
    if block:
        yield block


def contamination(benchmark: DataFrame, text: Column, window: int = 10,
                  item_id: str = "item_id", item_text: str = "text") -> Column:
    """A column that says where ``text`` repeats ``window`` words of a benchmark item.

    Returns a struct: ``n_words`` of the text, the ``spans`` of words covered
    by occurrences (merged, end exclusive) and the sorted, distinct
    ``item_ids`` found.  Null and empty texts have no words; null and empty
    items match nothing; an item without id marks words but is not listed.
    The benchmark is read once and broadcast in blocks of bounded size, and
    documents are searched where they lie, without a shuffle.
    """
    spark = benchmark.sparkSession
    shared = [spark.sparkContext.broadcast(block)
              for block in _blocks(benchmark, item_id, item_text, window)]
    shared = shared or [spark.sparkContext.broadcast([])]

    @F.pandas_udf(RESULT)
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        tables = _compile(shared[0].value, window) if len(shared) == 1 else None
        for texts in batches:
            found = [[] for _ in texts]
            sizes = [0] * len(texts)
            for block in shared:
                searches = tables or _compile(block.value, window)
                for at, content in enumerate(texts):
                    words = split_words(content)
                    for search in searches:
                        found[at] += [(start, start + search.length, name)
                                      for start, name in search.matches(words)]
                    sizes[at] = len(words)
            yield pd.DataFrame({
                "n_words": sizes,
                "spans": [merge_spans(hits) for hits in found],
                "item_ids": [sorted({name for _, _, name in hits if name is not None})
                             for hits in found]})

    return scan.asNondeterministic()(text)


def merge_spans(hits: list[tuple]) -> list[dict]:
    """Union of (start, end, ...) ranges as sorted ranges that do not touch."""
    merged: list[dict] = []
    for start, end, *_ in sorted(hits, key=lambda hit: hit[:2]):
        if merged and start <= merged[-1]["end"]:
            merged[-1]["end"] = max(end, merged[-1]["end"])
        else:
            merged.append({"start": start, "end": end})
    return merged


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """The documents without any benchmark passage, with their own columns."""
    found = contamination(benchmark, documents["text"], window)
    clean = documents.select(F.struct(*documents.columns).alias("row"), found.alias("found"))
    return clean.where(F.size("found.spans") == 0).select("row.*")
