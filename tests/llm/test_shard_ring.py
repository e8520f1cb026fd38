"""Shards of equal size on a hash ring."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from starmart.llm.shard_ring import assign_shards, fill_shards


def place(df, shards):
    return {row.id: row.shard for row in assign_shards(df, [F.col("id")], shards).collect()}


def test_shards_differ_by_one_row_and_slots_have_no_gaps(spark):
    rows = [(i, i % 3) for i in range(1003)] + [(None, 1)] * 40 + [(7, 1)] * 300
    df = spark.createDataFrame(rows, "id bigint, slot_hint int")
    found = assign_shards(df, [F.col("id")], 8).collect()
    assert len(found) == len(rows)
    sizes = Counter(row.shard for row in found)
    assert set(sizes) == set(range(8)) and max(sizes.values()) - min(sizes.values()) <= 1
    assert all({row.slot for row in found if row.shard == shard} == set(range(size))
               for shard, size in sizes.items())
    assert assign_shards(df.limit(0), [F.col("id")], 8).count() == 0


def test_a_further_shard_moves_few_rows(spark):
    df = spark.range(20_000)
    before, after = place(df, 8), place(df, 9)
    assert sum(before[i] != after[i] for i in before) < 0.45 * len(before)


def test_runs_cover_every_row_once():
    counts = {piece: piece % 7 + 1 for piece in range(0, 65536, 97)}
    seen = Counter()
    for piece, first, last, _, _ in fill_shards(counts, 5, 16):
        assert first == seen[piece]
        seen[piece] = last + 1
    assert seen == counts
