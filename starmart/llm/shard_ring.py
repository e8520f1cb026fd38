"""Shards by a consistent-hash ring with virtual nodes and bounded loads.

Rows and the virtual nodes of the shards have places on a ring.  A row belongs
to the next node clockwise; if that node's shard is full, it goes on to the next
shard with room.  The loads are bounded to the rounded mean, so shards differ by
one row at most, while a row keeps its shard wherever that is not full.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from starmart.session import run_dir

# The ring has this many slices.  The driver sees one row count for each.
SLICE_BITS = 16
VIRTUAL_NODES = 128


def ring_nodes(shards: int, virtual_nodes: int = VIRTUAL_NODES) -> list[tuple[int, int]]:
    """(slice, shard) of every virtual node, clockwise."""
    return sorted((zlib.crc32(f"{shard}/{copy}".encode()) >> (32 - SLICE_BITS), shard)
                  for shard in range(shards) for copy in range(virtual_nodes))


def fill_shards(counts: dict[int, int], shards: int,
                virtual_nodes: int = VIRTUAL_NODES) -> list[tuple[int, int, int, int, int]]:
    """Share out the rows of each slice, given how many it has.

    Returns runs (slice, first, last, shard, slot): rows ``first`` to ``last`` of the
    slice go to ``shard``, the first of them to ``slot`` there.
    """
    nodes = ring_nodes(shards, virtual_nodes)
    places = [place for place, _ in nodes]
    total = sum(counts.values())
    room = [total // shards + (shard < total % shards) for shard in range(shards)]
    used = [0] * shards
    onward = list(range(1, len(nodes))) + [0]
    runs = []
    for piece in sorted(counts):
        row, left = 0, counts[piece]
        start = at = bisect_left(places, piece) % len(nodes)
        while left:
            shard = nodes[at][1]
            taken = min(left, room[shard] - used[shard])
            if taken:
                runs.append((piece, row, row + taken - 1, shard, used[shard]))
                used[shard], row, left = used[shard] + taken, row + taken, left - taken
            if left:
                at = onward[at]
                while used[nodes[at][1]] == room[nodes[at][1]]:
                    at = onward[at]
                onward[start] = at  # what lies between stays full
    return runs


def assign_shards(rows: DataFrame, key: list[Column], shards: int,
                  virtual_nodes: int = VIRTUAL_NODES) -> DataFrame:
    """Add shard and slot (gapless from 0 in each shard) to ``rows``.

    ``key`` places a row on the ring.  Keys may be null or repeat; equal keys
    are neighbours, in no fixed order if the whole rows are equal.  ``rows`` is
    stored once; only row counts per slice, of which there are 65,536 at most,
    come to the driver.
    """
    spark = rows.sparkSession
    folder = run_dir(spark, "ring")
    place = F.xxhash64(*key)
    rows.withColumn("__place", place).write.parquet(folder)
    stored = spark.read.parquet(folder).withColumn(
        "__slice", F.shiftrightunsigned("__place", 64 - SLICE_BITS).cast("int"))
    counts = {row[0]: row[1] for row in stored.groupBy("__slice").count().collect()}
    runs = F.broadcast(spark.createDataFrame(
        fill_shards(counts, shards, virtual_nodes),
        "__slice int, __first bigint, __last bigint, shard int, __slot bigint"))
    order = Window.partitionBy("__slice").orderBy("__place", *rows.columns)
    ranked = stored.withColumn("__row", F.row_number().over(order) - 1)
    return ranked.join(runs, "__slice").where("__row BETWEEN __first AND __last").select(
        *rows.columns, "shard", (F.col("__slot") + F.col("__row") - F.col("__first"))
        .alias("slot"))
