"""Approximate nearest neighbours with robust-pruned graphs, one per shard.

The graph of a shard is built as in Subramanya et al., "DiskANN" (2019): a greedy
search for each vector proposes its neighbours, and of these only edges stay that
no kept, nearer neighbour can stand in for.  A beam search along the edges
answers queries.  Vectors and queries are handled in batches, so numpy does the
work.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from starmart.session import run_dir

DEGREE = 24
BEAM = 64
# How much nearer a kept neighbour must be to stand in for a candidate.
RELAXATION = 1.2
BATCH = 256
# Distinct vectors in a shard, and queries in a block, on average.
SHARD_ROWS = 5000
QUERY_ROWS = 2000


class NeighbourGraph:
    """Directed graph over unit vectors; -1 marks free places among the edges."""

    def __init__(self, vectors: np.ndarray, edges: np.ndarray | None = None):
        self.vectors = vectors.astype(np.float32)
        self.entry = int((self.vectors @ self.vectors.mean(axis=0)).argmax())
        self.edges = edges if edges is not None else self._build()

    def search(self, queries: np.ndarray, width: int = BEAM) -> np.ndarray:
        """The best ``width`` vectors met by a beam search for each query, nearest first; -1 pads."""
        rows = np.arange(len(queries))
        beam = np.full((len(queries), width), -1)
        score = np.full((len(queries), width), -np.inf, np.float32)
        beam[:, 0], score[:, 0] = self.entry, queries @ self.vectors[self.entry]
        done = beam < 0
        while not done.all():
            at = np.where(done, -np.inf, score).argmax(axis=1)
            node = np.where(done[rows, at], -1, beam[rows, at])
            done[rows, at] = True
            near = np.where(node[:, None] >= 0, self.edges[node], -1)
            fresh = (near >= 0) & ~(near[:, :, None] == beam[:, None, :]).any(axis=2)
            found = np.where(fresh, np.einsum("qed,qd->qe", self.vectors[near], queries), -np.inf)
            beam = np.concatenate([beam, np.where(fresh, near, -1)], axis=1)
            score = np.concatenate([score, found.astype(np.float32)], axis=1)
            done = np.concatenate([done, ~fresh], axis=1)
            order = np.argsort(-score, axis=1, kind="stable")[:, :width]
            beam, score, done = (np.take_along_axis(x, order, axis=1) for x in (beam, score, done))
        return beam

    def _build(self) -> np.ndarray:
        count = len(self.vectors)
        self.edges = np.full((count, DEGREE), -1)
        order = np.random.default_rng(7).permutation(count)
        order = np.concatenate([[self.entry], order[order != self.entry]])
        start = 1
        while start < count:
            new = order[start:start + min(start, BATCH)]
            start += len(new)
            # Neighbours among the vectors of the same batch are not in the graph yet.
            beside = np.tile(new, (len(new), 1)) if len(new) > 1 else np.full((1, 1), -1)
            similar = self.vectors[new] @ self.vectors[new].T
            nearest = np.argsort(-similar, axis=1)[:, :DEGREE]
            found = np.concatenate([self.search(self.vectors[new]),
                                    np.take_along_axis(beside, nearest, axis=1)], axis=1)
            self.edges[new] = self._prune(new, found)
            self._link_back(new)
        return self.edges

    def _link_back(self, new: np.ndarray) -> None:
        """Add the reverse of each new edge, pruning where a vector has too many."""
        source = np.repeat(new, DEGREE)
        target = self.edges[new].ravel()
        source, target = source[target >= 0], target[target >= 0]
        order = np.argsort(target, kind="stable")
        targets, first, counts = np.unique(target[order], return_index=True, return_counts=True)
        for low in range(0, len(targets), BATCH):
            part = slice(low, low + BATCH)
            incoming = np.full((len(targets[part]), counts[part].max()), -1)
            for row, (begin, size) in enumerate(zip(first[part], counts[part])):
                incoming[row, :size] = source[order][begin:begin + size]
            self.edges[targets[part]] = self._prune(
                targets[part], np.concatenate([self.edges[targets[part]], incoming], axis=1))

    def _prune(self, nodes: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Robust pruning: keep the nearest candidate, drop those it can stand in for, repeat."""
        vectors = self.vectors[candidates]
        distance = 1 - np.einsum("ncd,nd->nc", vectors, self.vectors[nodes])
        distance[(candidates < 0) | (candidates == nodes[:, None])] = np.inf
        rows, kept = np.arange(len(nodes)), np.full((len(nodes), DEGREE), -1)
        for place in range(DEGREE):
            nearest = distance.argmin(axis=1)
            alive = np.isfinite(distance[rows, nearest])
            if not alive.any():
                break
            kept[alive, place] = candidates[rows, nearest][alive]
            between = 1 - np.einsum("ncd,nd->nc", vectors, vectors[rows, nearest])
            distance[RELAXATION * between <= distance] = np.inf
            distance[rows, nearest] = np.inf
            distance[candidates == kept[:, place, None]] = np.inf
        return kept


def _units(vectors: pd.Series | list) -> np.ndarray:
    stacked = np.stack([np.asarray(v, np.float64) for v in vectors])
    stacked /= np.abs(stacked).max(axis=1, keepdims=True)
    return stacked / np.linalg.norm(stacked, axis=1, keepdims=True)


def usable_vectors(rows: DataFrame, vec_id: str, vector: str) -> DataFrame:
    """vec_id and vector of the rows whose vector is finite and not zero."""
    value = F.col(vector)
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.select(F.col(vec_id).alias("vec_id"), value.alias("vector")).where(
        F.col("vec_id").isNotNull() & value.isNotNull() & finite
        & F.exists(value, lambda x: x != 0))


def nearest_neighbours(rows: DataFrame, queries: DataFrame, k: int = 5, vec_id: str = "vec_id",
                       vector: str = "embedding") -> DataFrame:
    """The ``k`` vectors of ``rows`` with the largest cosine to each query.

    Returns query_id, rank (from 1), vec_id and score, ties by smaller vec_id.  A
    query's own id is no candidate.  Null and zero vectors and those with null or
    non-finite components take no part; all others are indexed.  Equal vectors
    share one place in a graph, which lists as many of their smallest ids as a
    result can hold; an id with several vectors counts with the nearest.  Graphs are stored, and blocks of queries meet each of them.
    """
    spark = rows.sparkSession
    folder = run_dir(spark, "graphs")
    vectors = usable_vectors(rows, vec_id, vector)
    smallest = Window.partitionBy("vector").orderBy("vec_id")
    distinct = vectors.distinct().withColumn("n", F.row_number().over(smallest)).where(
        F.col("n") <= k + 1).groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
    distinct.write.parquet(f"{folder}/vectors")
    distinct = spark.read.parquet(f"{folder}/vectors")
    shards = -(-distinct.count() // SHARD_ROWS) or 1
    shard = F.pmod(F.xxhash64("vector"), F.lit(shards)).cast("int").alias("shard")

    def build(group: pd.DataFrame) -> pd.DataFrame:
        graph = NeighbourGraph(_units(group["vector"]))
        original = np.stack([np.asarray(v, np.float64) for v in group["vector"]])
        ids = np.full((len(group), k + 1), -1, np.int64)
        taken = np.zeros((len(group), k + 1), bool)
        for row, members in enumerate(group["ids"]):
            ids[row, :len(members)], taken[row, :len(members)] = members, True
        return pd.DataFrame({"shard": [group["shard"].iloc[0]], "size": [len(group)],
                             "vectors": [original.tobytes()], "ids": [ids.tobytes()],
                             "taken": [taken.tobytes()],
                             "edges": [graph.edges.astype(np.int32).tobytes()]})

    # One task per shard, as building a graph costs far more than reading its vectors.
    distinct.withColumn("shard", shard).repartition(shards, "shard").groupBy(
        "shard", F.size("vector")).applyInPandas(
        build, "shard int, size int, vectors binary, ids binary, taken binary, edges binary"
    ).write.parquet(f"{folder}/graphs")
    graphs = spark.read.parquet(f"{folder}/graphs")

    asked = usable_vectors(queries, vec_id, vector).distinct()
    blocks = -(-asked.count() // QUERY_ROWS) or 1
    block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block")
    blocked = asked.groupBy(block).agg(F.collect_list(F.col("vec_id")).alias("query_ids"),
                                       F.collect_list(F.col("vector")).alias("queries"))
    everywhere = blocked.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for one in batch.itertuples(index=False):
                yield _answer(one, k)

    # Every shard gets a copy of each block.  Copies must not be broadcast, since they would
    # all pass through the driver.
    found = graphs.join(everywhere.hint("merge"), "shard").drop("block").mapInPandas(
        search, "query_id bigint, vec_id bigint, score double").groupBy("query_id", "vec_id").agg(
        F.max("score").alias("score"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def _answer(one, k: int) -> pd.DataFrame:
    """The best ``k`` ids of one graph for each query of one block."""
    original = np.frombuffer(one.vectors, np.float64).reshape(one.size, -1)
    ids = np.frombuffer(one.ids, np.int64).reshape(one.size, -1)
    taken = np.frombuffer(one.taken, bool).reshape(one.size, -1)
    edges = np.frombuffer(one.edges, np.int32).reshape(one.size, -1)
    graph = NeighbourGraph(_units(original), edges)
    fitting = [at for at, query in enumerate(one.queries) if len(query) == original.shape[1]]
    rows = []
    for low in range(0, len(fitting), BATCH):
        part = fitting[low:low + BATCH]
        asked = np.stack([np.asarray(one.queries[at], np.float64) for at in part])
        for at, query, beam in zip(part, asked, graph.search(_units(asked).astype(np.float32))):
            beam = beam[beam >= 0][:4 * k]
            near = original[beam]
            score = (near * query).sum(axis=1) / (
                np.sqrt((near * near).sum(axis=1)) * np.sqrt((query * query).sum()))
            own = one.query_ids[at]
            matches = sorted((-s, i) for s, node in zip(score.tolist(), beam)
                             for i in ids[node][taken[node]].tolist() if i != own)
            rows += [(own, i, -s) for s, i in matches[:k]]
    return pd.DataFrame(rows, columns=["query_id", "vec_id", "score"])
