"""Likelihood of texts under prediction by partial matching (PPM) over bytes.

A text is read as its words (A to Z in lower case) with one space between them and one
end mark.  The model is a trie of byte contexts with the counts of what follows them.  A
byte is predicted from the longest context that the trie knows; one that never followed
it costs an escape to the next shorter context, where the bytes already ruled out take
no part.  Below the empty context all bytes are equally likely.

The counts cover all training texts.  Contexts before at least one in ``2 ** SHARE_BITS``
of all counted bytes are broadcast, each with all that follows it.  Every shorter end of such
a context is at least as frequent, so the broadcast part gives exact probabilities.  There are
at most ``2 ** SHARE_BITS`` of these contexts of each length, however large the corpus is.
The few bytes after other contexts meet their probabilities in a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.word_bytes import Words, binary_values, split_words, text_slices
from starmart.session import run_dir

ORDER = 5
# Contexts are dealt to tasks by their nearest NEAR bytes.
NEAR = 3
SHARE_BITS = 21
WHITE_SPACE = b" \t\n\x0b\x0c\r"
# Neither byte occurs in UTF-8.  START fills the context before a text; as a word of
# its own it also stands for the end of the text in word counts.
START, END = 0xFF, 0xFE
MARK = bytes([START]) * ORDER
# Distinct byte runs that a task holds before it hands them on.
HELD = 1 << 21


def _marked_words(texts: pa.Array) -> Words:
    """Words of ``texts``, each text led by MARK and closed by END in place of a space."""
    words = split_words(texts, WHITE_SPACE, mark=MARK)
    words.data[words.starts[words.bounds[1:]] - 1] = END
    return words


def _runs(data: np.ndarray) -> np.ndarray:
    """Each byte from the sixth on with the five before it, the nearest one highest."""
    wide = data.astype(np.uint64)
    runs = wide[ORDER:].copy()
    for back in range(1, ORDER + 1):
        runs <<= np.uint64(8)
        runs |= wide[ORDER - back:len(wide) - back]
    return runs


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct sorted ``keys`` with their summed ``counts``."""
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[first], np.add.reduceat(counts, first)


def _count_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of the byte runs of each order, by order and run."""
    keys, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)

    def by_order():
        for order in range(ORDER + 1):
            part = keys >> np.uint64(8 * (ORDER - order))
            first = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]]))
            yield pa.RecordBatch.from_pydict({
                "depth": np.full(len(first), order, np.int32),
                "run": part[first].astype(np.int64),
                "n": np.add.reduceat(counts, first)})

    for batch in batches:
        for rows in text_slices(batch, "text"):
            runs = _runs(_marked_words(rows.column("text")).data)
            runs = np.sort(runs[runs >> np.uint64(8 * ORDER) != START])
            first = np.flatnonzero(np.concatenate([[True], runs[1:] != runs[:-1]]))
            sizes = np.diff(np.concatenate([first, [len(runs)]]))
            keys, counts = _summed(np.concatenate([keys, runs[first]]),
                                   np.concatenate([counts, sizes]))
            if len(keys) > HELD:
                yield from by_order()
                keys, counts = keys[:0], counts[:0]
    if len(keys):
        yield from by_order()


@dataclass
class ByteModel:
    """The trie as sorted arrays; each list has one entry per order."""

    runs: list[np.ndarray]        # a context and the byte after it
    counts: list[np.ndarray]      # log10 count of each run
    contexts: list[np.ndarray]    # contexts that something followed
    totals: list[np.ndarray]      # per context: log10 of its total and of its escape's share
    ruled_out: list[np.ndarray]   # the same for the next shorter context, less what followed here
    unseen: float                 # log10 probability of a byte below the empty context

    def score(self, words: Words, block: int = 1 << 20,
              missing: list[tuple[np.ndarray, np.ndarray]] | None = None) -> np.ndarray:
        """log10 probability of each text.

        ``missing`` receives the places and runs of the bytes whose longest context the model
        lacks; they then add nothing here.  Without it, shorter contexts predict them.
        """
        costs = np.zeros(len(words.data))
        for start in range(0, len(words.data) - ORDER, block):
            runs = _runs(words.data[start:start + block + ORDER])
            part = self._costs(runs, missing is None)
            if missing is not None:
                at = np.flatnonzero(np.isnan(part))
                missing.append((at + start + ORDER, runs[at]))
                part[at] = 0
            costs[start + ORDER:start + ORDER + len(runs)] = part
        ends = words.starts[words.bounds]
        return np.add.reduceat(costs, ends[:-1]) if len(ends) > 1 else np.zeros(0)

    def _costs(self, runs: np.ndarray, whole: bool = True) -> np.ndarray:
        """log10 probability of the last byte of each run; 0 for the marks before a text.

        Unless the model is ``whole``, a byte after an unknown longest context gets NaN.
        """
        costs = np.zeros(len(runs))
        left = np.flatnonzero(runs >> np.uint64(8 * ORDER) != START)
        longer = np.full(len(left), -1)   # the context just escaped from, if it was known
        for order in range(ORDER, -1, -1):
            run = runs[left] >> np.uint64(8 * (ORDER - order))
            context = run & np.uint64((1 << 8 * order) - 1)
            found, at = _find(self.runs[order], run)
            if order == ORDER:   # most bytes end here, so only the others look further
                costs[left[found]] = self.first[at[found]]
                left, context, longer = left[~found], context[~found], longer[~found]
                found, at = found[~found], at[~found]
            known, node = _find(self.contexts[order], context)
            if order == ORDER and not whole:
                costs[left[~known]] = np.nan
                left, longer, found, at, node = (
                    part[known] for part in (left, longer, found, at, node))
                known = known[known]
            weight = np.zeros((len(left), 2))
            weight[known] = self.totals[order][node[known]]
            inner = longer >= 0
            if inner.any():
                weight[inner] = self.ruled_out[order + 1][longer[inner]]
            costs[left[found]] += self.counts[order][at[found]] - weight[found, 0]
            costs[left[~found]] += weight[~found, 1]
            longer = np.where(known, node, -1)[~found]
            left = left[~found]
        costs[left] += self.unseen
        return costs

    def __post_init__(self):
        context = self.runs[ORDER] & np.uint64((1 << 8 * ORDER) - 1)
        node = np.searchsorted(self.contexts[ORDER], context)
        self.first = self.counts[ORDER] - self.totals[ORDER][node, 0]


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each of ``wanted`` is among the sorted ``keys``, and where."""
    if not len(keys):
        return np.zeros(len(wanted), bool), np.zeros(len(wanted), np.int64)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return keys[at] == wanted, at


def build_model(counted: list[tuple[np.ndarray, np.ndarray]]) -> ByteModel:
    """The model of the sorted runs and counts of each order, shortest first.

    Each context comes with all that follows it and with all its shorter ends.
    """
    runs = [keys for keys, _ in counted]
    contexts, totals, ruled_out = [], [], []
    sums, sizes = [], []   # per context: counts and kinds of what followed
    for order, (keys, counts) in enumerate(counted):
        nodes, inverse = np.unique(keys & np.uint64((1 << 8 * order) - 1), return_inverse=True)
        total = np.bincount(inverse, counts, len(nodes))
        kinds = np.bincount(inverse, minlength=len(nodes)).astype(float)
        contexts.append(nodes)
        sums.append(total)
        sizes.append(kinds)
        totals.append(np.log10(np.stack([total + kinds, kinds / (total + kinds)], axis=1)))
        less = np.zeros((len(nodes), 2))
        if order and len(nodes):
            parent = np.searchsorted(contexts[order - 1], nodes >> np.uint64(8))
            same = np.searchsorted(runs[order - 1], keys >> np.uint64(8))
            taken = np.bincount(inverse, counted[order - 1][1][same], len(nodes))
            escape = sizes[order - 1][parent] - kinds
            rest = sums[order - 1][parent] - taken + escape
            some = escape > 0   # otherwise nothing is left to tell apart: a certain escape
            less[some] = np.log10(np.stack([rest[some], escape[some] / rest[some]], axis=1))
        ruled_out.append(less)
    unseen = -np.log10(256.0 - len(runs[0]))
    return ByteModel(runs, [np.log10(counts) for _, counts in counted], contexts, totals,
                     ruled_out, unseen)


def _by_order(table: pa.Table) -> list[tuple[np.ndarray, np.ndarray]]:
    """Sorted runs and counts of each order in ``table``."""
    table = table.sort_by("run")
    depth, n = table.column("depth").to_numpy(), table.column("n").to_numpy()
    run = table.column("run").to_numpy().astype(np.uint64)
    return [(run[depth == order], n[depth == order]) for order in range(ORDER + 1)]


def train_byte_model(documents: DataFrame, folder: str | None = None) -> ByteModel:
    """The frequent contexts of column ``text`` of ``documents``; null counts as an empty text.

    Spark counts the byte runs of all texts and stores them in ``folder``; only what follows
    contexts with their share of all bytes comes to the driver.
    """
    counted = documents.select(F.col("text").cast("string").alias("text")).mapInArrow(
        _count_runs, "depth int, run bigint, n bigint").groupBy("depth", "run").agg(
        F.sum("n").alias("n"))
    folder = folder or run_dir(documents.sparkSession, "byte-runs")
    counted.write.parquet(folder)
    stored = documents.sparkSession.read.parquet(folder)
    total = stored.where("depth = 0").agg(F.sum("n")).first()[0] or 0
    context = F.expr("run & (shiftleft(1L, 8 * depth) - 1)")
    followed = F.sum("n").over(Window.partitionBy("depth", context))
    kept = stored.withColumn("followed", followed).where(
        F.col("followed") >= F.lit(total / 2 ** SHARE_BITS)).drop("followed")
    return build_model(_by_order(kept.toArrow()))


def run_costs(counted: DataFrame, wanted: DataFrame) -> DataFrame:
    """log10 probability of the last byte of each ``run`` of ``wanted``: run, cost.

    ``counted`` has the stored runs of all orders.  Contexts with the same nearest bytes meet
    in one task, with the runs of these bytes; only runs too short to be dealt so, which are
    few in any corpus, go to every task.
    """
    short = counted.where(F.col("depth") < NEAR).toArrow()
    shared = counted.sparkSession.sparkContext.broadcast(short)
    groups = 32 + counted.count() // 2 ** 20

    def group(depth: Column) -> Column:
        near = F.call_function("shiftright", F.col("run"), 8 * (depth - NEAR))
        return F.pmod(F.xxhash64(near.bitwiseAND(2 ** (8 * NEAR) - 1)), F.lit(groups))

    def costs(table: pa.Table) -> pa.Table:
        is_wanted = pc.is_null(table.column("n"))
        runs = table.filter(is_wanted).column("run")
        known = table.filter(pc.invert(is_wanted)).select(["depth", "run", "n"])
        model = build_model(_by_order(pa.concat_tables(
            [shared.value.cast(known.schema), known])))
        cost = model._costs(runs.to_numpy().astype(np.uint64))
        return pa.table({"run": runs, "cost": cost})

    order = F.lit(ORDER)
    long = counted.where(F.col("depth") >= NEAR).select(
        group(F.col("depth")).alias("group"), "depth", "run", "n")
    return long.unionByName(wanted.select(
        group(order).alias("group"), order.alias("depth"), "run",
        F.lit(None).cast("bigint").alias("n"))).groupBy("group").applyInArrow(
        costs, "run bigint, cost double")


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in text_slices(batch, "text"):
            words = _marked_words(rows.column("text"))
            words.data[words.starts[1:] - 1] = 0x20
            counts = pc.value_counts(binary_values(words.data, words.starts))
            yield pa.RecordBatch.from_arrays(
                [counts.field(0).cast(pa.binary()), counts.field(1)], ["word", "n"])


def count_words(documents: DataFrame) -> DataFrame:
    """How often column ``text`` has each word: word, n.

    Words are bytes with a space after them; the end of a text counts as the word MARK.
    """
    return documents.select(F.col("text").cast("string").alias("text")).mapInArrow(
        _count_words, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def score_documents(documents: DataFrame, training: DataFrame) -> DataFrame:
    """Log-likelihood of every text by the byte model of ``training`` and by its word counts.

    Reads ``doc_id`` and ``text`` of ``documents`` and returns one row for each of its rows,
    repeated ones included: ``doc_id``, ``n_tokens`` (words and one end), ``n_known`` (tokens
    that the training texts have), ``train_tokens`` (tokens there), ``base_score`` (word
    frequencies, one added to each) and ``score`` (byte model), both in log10.  A null text
    is an empty one.  Without training texts every byte costs the same.

    Words with at least one in ``2 ** 20`` of all tokens are few and go to every task; all
    others meet their counts in a join, where none of them is common enough to be skewed.
    So do the bytes after rare contexts.
    """
    spark = documents.sparkSession
    folder = run_dir(spark, "likelihood")
    count_words(training).write.parquet(f"{folder}/words")
    words = spark.read.parquet(f"{folder}/words")
    tokens, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("n")).first()
    is_common = F.col("n") >= F.lit(tokens / 2 ** 20)
    common = words.where(is_common).toArrow().combine_chunks()
    shared = spark.sparkContext.broadcast((
        train_byte_model(training, f"{folder}/runs"), common.column("word").combine_chunks().cast(pa.large_binary())
        if common.num_rows else pa.array([], pa.large_binary()),
        np.log10(common.column("n").to_numpy() + 1.0)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, known_words, logs = shared.value
        for batch in batches:
            for rows in text_slices(batch, "text"):
                yield _scored(rows, model, known_words, logs)

    kind = documents.schema["doc_id"].dataType.simpleString()
    documents.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        score, f"doc_id {kind}, n_tokens bigint, n_common bigint, common double, score double, "
               "others array<binary>, rare array<bigint>").withColumn("row", F.monotonically_increasing_id()) \
        .write.parquet(f"{folder}/scored")
    scored = spark.read.parquet(f"{folder}/scored")
    others = scored.select("row", F.explode("others").alias("word")).join(
        words.where(~is_common), "word").groupBy("row").agg(
        F.count("n").alias("n_other"), F.sum(F.log10(F.col("n") + 1)).alias("other"))
    rare = scored.select("row", F.explode("rare").alias("run"))
    costs = run_costs(spark.read.parquet(f"{folder}/runs"), rare.select("run").distinct())
    rest = rare.join(costs, "run").groupBy("row").agg(F.sum("cost").alias("rest"))
    none = F.lit(0)
    each = F.lit(float(np.log10(tokens + distinct + 1)))
    return scored.drop("others", "rare").join(others, "row", "left").join(
        rest, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_common") + F.coalesce("n_other", none)).alias("n_known"),
        F.lit(tokens).cast("bigint").alias("train_tokens"),
        (F.col("common") + F.coalesce("other", none) - F.col("n_tokens") * each)
        .alias("base_score"), (F.col("score") + F.coalesce("rest", none)).alias("score"))


def _scored(rows: pa.RecordBatch, model: ByteModel, known_words: pa.Array,
            logs: np.ndarray) -> pa.RecordBatch:
    words = _marked_words(rows.column("text"))
    missing = []
    score = model.score(words, missing=missing)
    places, runs = (np.concatenate(parts) for parts in zip(*missing))
    rare = np.searchsorted(places, words.starts[words.bounds])
    words.data[words.starts[1:] - 1] = 0x20
    tokens = binary_values(words.data, words.starts)
    at = pc.index_in(tokens, value_set=known_words)
    common = pc.is_valid(at).to_numpy(zero_copy_only=False)
    value = np.zeros(len(common))
    value[common] = logs[pc.drop_null(at).to_numpy()]
    start = words.bounds[:-1]
    others = np.concatenate([[0], np.cumsum(~common)])[words.bounds]
    return pa.RecordBatch.from_arrays(
        [rows.column("doc_id"), pa.array(np.diff(words.bounds)),
         pa.array(np.add.reduceat(common.astype(np.int64), start)),
         pa.array(np.add.reduceat(value, start)), pa.array(score),
         pa.ListArray.from_arrays(pa.array(others, pa.int32()),
                                  tokens.filter(pa.array(~common)).cast(pa.binary())),
         pa.ListArray.from_arrays(pa.array(rare, pa.int32()), pa.array(runs.astype(np.int64)))],
        ["doc_id", "n_tokens", "n_common", "common", "score", "others", "rare"])
