"""Graph search against the exact nearest vectors of small tables."""

from __future__ import annotations

import numpy as np
import pytest

from starmart.llm import vector_search
from starmart.llm.vector_search import nearest_neighbours


def exact(ids, vectors, query, k):
    scores = {}
    for vec_id, vector in zip(ids, vectors):
        if vec_id != ids[query]:
            score = vector @ vectors[query] / np.linalg.norm(vector) / np.linalg.norm(vectors[query])
            scores[vec_id] = max(scores.get(vec_id, -2), round(float(score), 12))
    return [i for i, _ in sorted(scores.items(), key=lambda item: (-item[1], item[0]))[:k]]


@pytest.mark.parametrize("shard_rows", [5000, 300])
def test_recall_with_clusters_and_a_very_common_vector(spark, monkeypatch, shard_rows):
    monkeypatch.setattr(vector_search, "SHARD_ROWS", shard_rows)
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(12, 16))
    vectors = centres[draw.integers(12, size=1500)] + 0.3 * draw.normal(size=(1500, 16))
    vectors[::3] = vectors[0]
    vectors = vectors.astype(np.float32).astype(np.float64)
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)],
                               "vec_id bigint, embedding array<float>")
    found = nearest_neighbours(df, df.where("vec_id % 25 = 0")).toPandas()
    hits = 0
    for query, rows in found.groupby("query_id"):
        rows = rows.sort_values("rank")
        assert rows["rank"].tolist() == [1, 2, 3, 4, 5] and query not in set(rows["vec_id"])
        cosine = vectors[rows["vec_id"]] @ vectors[query] / (
            np.linalg.norm(vectors[rows["vec_id"]], axis=1) * np.linalg.norm(vectors[query]))
        assert np.allclose(rows["score"], cosine, atol=1e-12)
        wanted = exact(range(1500), vectors, query, 5)
        hits += len(set(wanted) & set(rows["vec_id"]))
        if query % 3 == 0:
            assert rows["vec_id"].tolist() == wanted
    assert found["query_id"].nunique() == 60 and hits >= 0.95 * 300


def test_odd_vectors_take_no_part(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (1, [2.0, 0.0]), (2, None), (3, [0.0, 0.0]), (4, [1.0, None]),
            (5, [nan, 1.0]), (6, [inf, 1.0]), (7, [0.0, 3.0]), (None, [1.0, 1.0]), (1, [2.0, 0.0])]
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    found = nearest_neighbours(df, df).select("query_id", "rank", "vec_id").collect()
    assert sorted(map(tuple, found)) == [(0, 1, 1), (0, 2, 7), (1, 1, 0), (1, 2, 7),
                                         (7, 1, 0), (7, 2, 1)]
    assert nearest_neighbours(df.limit(0), df.limit(0)).count() == 0


def test_query_copies_are_not_broadcast(spark):
    df = spark.createDataFrame([(i, [1.0, float(i)]) for i in range(100)],
                               "vec_id bigint, embedding array<double>")
    found = nearest_neighbours(df, df.where("vec_id % 50 = 0"))
    assert "BroadcastHashJoin" not in found._jdf.queryExecution().executedPlan().toString()
