"""Packing documents into training sequences by best-fit decreasing."""

from __future__ import annotations

import base64
import os
import re
import zlib
from array import array
from collections.abc import Iterator
from functools import cached_property, lru_cache

import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from starmart.session import run_dir

# Runs of white space that a tokenizer may join.  In texts without them the ids of the
# words, each with the space before it, make up the ids of the text.
_LONG_SPACE = re.compile(r"\s\s\s|\s\s\Z")
# How the tokenizer splits a text before it merges bytes.
_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Encoded words that a worker remembers.
CACHED_WORDS = 600_000
# Groups that the pieces of one length are numbered in, so no length is one task.
SALTS = 64

PIECE = ("doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, "
         "ids binary")


class WordEncoder:
    """Encodes texts word by word and remembers the ids of words it has seen."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        self.encode = tiktoken.Encoding("byte-bpe", pat_str=_PATTERN, mergeable_ranks=ranks,
                                        special_tokens={}).encode_ordinary
        self.known: dict[str, bytes] = {}

    def _ids(self, text: str) -> bytes:
        return array("I", self.encode(text)).tobytes()

    def ids(self, text: str) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit numbers."""
        if _LONG_SPACE.search(text):
            return self._ids(text)
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        parts, known = [], self.known
        for line in text.split("\n"):
            first, *words = line.split(" ")
            parts.append(self._ids(first))
            for word in words:
                ids = known.get(word)
                if ids is None:
                    ids = known[word] = self._ids(" " + word)
                parts.append(ids)
            parts.append(self.line_feed)
        return b"".join(parts[:-1])

    @cached_property
    def line_feed(self) -> bytes:
        return self._ids("\n")


@lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    """One encoder for all tasks of a worker."""
    return WordEncoder(path)


def tokenize_pieces(documents: DataFrame, tokenizer: str | None = None, window: int = 1024,
                    end_id: int = 0, keep_ids: bool = True) -> DataFrame:
    """Token pieces of every document: full windows, then what is left.

    A document is the ids of its text (null: none) followed by ``end_id``, so
    it always gives a piece.  Returns doc_id, start, length, ids_crc32 (of the
    ids as little-endian unsigned 32-bit numbers), doc_tokens, and the ids in
    that form (null without ``keep_ids``).  ``tokenizer`` is the path of a rank file
    on every executor; by default byte_bpe_50k.tiktoken in $TOKENIZER_DIR.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = word_encoder(path)
        last = array("I", [end_id]).tobytes()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].astype("object"), batch["text"]):
                ids = (encoder.ids(text) if text else b"") + last
                for start in range(0, len(ids), 4 * window):
                    part = ids[start:start + 4 * window]
                    rows.append((None if pd.isna(doc_id) else int(doc_id), start // 4,
                                 len(part) // 4, zlib.crc32(part), len(ids) // 4,
                                 part if keep_ids else None))
            yield pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids_crc32",
                                              "doc_tokens", "ids"]).astype({"doc_id": "Int64"})

    return documents.select("doc_id", "text").mapInPandas(cut, PIECE)


class OpenWindows:
    """Open windows by remaining capacity, under a segment tree of their counts."""

    def __init__(self, window: int):
        self.leaves = 1 << window.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.groups: dict[int, list[list[int]]] = {}

    def add(self, capacity: int, first: int, number: int) -> None:
        """Open ``number`` windows, numbered from ``first``, with the same capacity."""
        if capacity and number:
            self.groups.setdefault(capacity, []).append([first, number])
            self._change(capacity, 1)

    def _change(self, capacity: int, by: int) -> None:
        node = capacity + self.leaves
        while node:
            self.count[node] += by
            node //= 2

    def tightest(self, length: int) -> int | None:
        """The smallest capacity of at least ``length`` that an open window has."""
        node = length + self.leaves
        if self.count[node]:
            return length
        while node > 1:
            if node % 2 == 0 and self.count[node + 1]:
                node += 1
                while node < self.leaves:
                    node = 2 * node if self.count[2 * node] else 2 * node + 1
                return node - self.leaves
            node //= 2
        return None

    def take(self, capacity: int) -> tuple[int, int]:
        """Remove one group of windows with this capacity: first number and count."""
        self._change(capacity, -1)
        return tuple(self.groups[capacity].pop())


def best_fit_decreasing(lengths: dict[int, int], window: int) -> list[tuple[int, ...]]:
    """Place pieces, given only how many there are of each length.

    Pieces of one length are alike, and so are windows of one capacity, so
    whole groups are placed in one step, with the result of placing the pieces
    one by one, longest first, each into the tightest window that holds it.
    Returns runs (length, first_rank, last_rank, per_window, first_window,
    offset): piece ``r`` of the length lies in window
    ``first_window + (r - first_rank) // per_window``, after ``offset`` and the
    pieces of the run before it in there.
    """
    open_windows, runs, opened = OpenWindows(window), [], 0
    for length in sorted(lengths, reverse=True):
        rank, left = 0, lengths[length]
        while left:
            capacity = open_windows.tightest(length)
            if capacity is None:
                capacity, first = window, opened
                number = -(-left // (window // length))
                opened += number
            else:
                first, number = open_windows.take(capacity)
            each = capacity // length
            full = min(number, left // each)
            if full:
                runs.append((length, rank, rank + full * each - 1, each, first,
                             window - capacity))
                open_windows.add(capacity - each * length, first, full)
                rank, left = rank + full * each, left - full * each
                first, number = first + full, number - full
            if left and number:
                runs.append((length, rank, rank + left - 1, left, first, window - capacity))
                open_windows.add(capacity - left * length, first, 1)
                first, number, left = first + 1, number - 1, 0
            open_windows.add(capacity, first, number)
    return runs


def pack(pieces: DataFrame, window: int = 1024) -> DataFrame:
    """Add sequence_id and offset to pieces of at most ``window`` tokens.

    Offsets in a sequence are gapless from 0.  ``pieces`` is stored once; the
    driver sees only the number of pieces of each length, and the pieces find
    their place by their number among those of the same length.
    """
    spark = pieces.sparkSession
    folder = run_dir(spark, "token-pieces")
    salt = F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(SALTS)).cast("int")
    pieces.withColumn("salt", salt).write.parquet(folder)
    stored = spark.read.parquet(folder)
    counts = stored.groupBy("length", "salt").count().toPandas().sort_values(["length", "salt"])
    counts["before"] = counts.groupby("length")["count"].cumsum() - counts["count"]
    # At most SALTS rows for each possible length, and few runs for each.
    before = F.broadcast(spark.createDataFrame(
        counts[["length", "salt", "before"]], "length bigint, salt int, before bigint"))
    runs = F.broadcast(spark.createDataFrame(
        best_fit_decreasing(counts.groupby("length")["count"].sum().to_dict(), window),
        "length bigint, first_rank bigint, last_rank bigint, per_window bigint, "
        "first_window bigint, filled bigint"))
    within = Window.partitionBy("length", "salt").orderBy("doc_id", "start", "ids_crc32")
    ranked = stored.withColumn("number", F.row_number().over(within)).join(
        before, ["length", "salt"]).withColumn("rank", F.col("before") + F.col("number") - 1)
    place = F.col("rank") - F.col("first_rank")
    return ranked.join(runs, (ranked["length"] == runs["length"])
                       & F.col("rank").between(F.col("first_rank"), F.col("last_rank"))).select(
        *[ranked[name] for name in pieces.columns],
        (F.col("first_window") + F.floor(place / F.col("per_window"))).alias("sequence_id"),
        (F.col("filled") + place % F.col("per_window") * ranked["length"]).alias("offset"))
