"""SimHash near-duplicates, found through deletion variants of fingerprint segments."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.graph import connected_components
from starmart.session import run_dir

BITS = 64
SEED = 42
# Shingle hashes whose bits are counted at once.
HASH_BLOCK = 1 << 15


def simhash(text: str | None, shingle: int = 4) -> int:
    """Signed 64-bit fingerprint of the word shingles of a text.

    Words are split at ASCII white space, A-Z lower-cased.  A bit is 1 if it is
    set in over half the XXH64 hashes of the shingles, repeats included.  Fewer
    words than a shingle count as one shingle; no words give fingerprint zero.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = ends - lengths
    size = min(shingle, len(words))
    starts, ends = starts[:len(words) - size + 1], ends[size - 1:]
    ones = np.zeros(BITS, np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, len(starts), HASH_BLOCK):
        ranges = zip(starts[at:at + HASH_BLOCK].tolist(), ends[at:at + HASH_BLOCK].tolist())
        hashes = np.array([digest(joined[a:b], SEED) for a, b in ranges], np.uint64)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(starts), bitorder="little").view(np.int64)[0])


def fingerprint(text: Column, shingle: int = 4) -> Column:
    """The SimHash fingerprint of a text column, as a bigint."""
    @F.pandas_udf("bigint")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(content, shingle) for content in texts], dtype="int64")
    return hashed(text)


def deletion_variants(value: Column, distance: int) -> Column:
    """Keys that two fingerprints within ``distance`` bits have in common.

    Among distance // 2 + 1 segments one differs by at most one bit, so it is
    equal once the right bit is left out.  Each key names a segment, the bit
    left out and the remaining bits.
    """
    segments = distance // 2 + 1
    cuts = [BITS * i // segments for i in range(segments + 1)]
    keys = []
    for low, high in zip(cuts, cuts[1:]):
        part = F.shiftrightunsigned(value, low).bitwiseAND(F.lit((1 << (high - low)) - 1))
        for bit in range(high - low):
            above = F.shiftleft(F.shiftright(part, bit + 1), bit)
            rest = above.bitwiseOR(part.bitwiseAND(F.lit((1 << bit) - 1)))
            keys.append(F.struct(F.lit(low + bit).cast("tinyint").alias("bit"), rest.alias("rest")))
    return F.array(*keys)


def spanning_links(values: np.ndarray, distance: int) -> Iterator[tuple[int, int]]:
    """Links that join exactly the values connected by steps of ``distance`` bits.

    Each value reached is compared only with those not reached yet, and gives
    at most one link, so a dense group costs far less than all of its pairs.
    """
    rest = np.unique(values)
    while len(rest) > 1:
        queue, rest = [rest[0]], rest[1:]
        while queue and len(rest):
            value = queue.pop()
            near = np.bitwise_count(rest ^ value) <= distance
            if near.any():
                found = rest[near]
                rest = rest[~near]
                queue.extend(found)
                yield from ((int(value), int(other)) for other in found)


def linked_fingerprints(prints: DataFrame, distance: int = 4) -> DataFrame:
    """Links (a, b) that connect the distinct fingerprints within ``distance`` bits.

    ``prints`` has one bigint column.  The links keep every chain whole without
    listing all pairs of a dense group.
    """
    value = prints.columns[0]
    # Each fingerprint gives many keys, so a few small partitions are dealt out first.
    parts = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed = prints.distinct().repartition(parts).select(F.explode(deletion_variants(F.col(value), distance))
                                     .alias("key"), F.col(value).alias("value"))
    buckets = keyed.groupBy("key").agg(F.collect_list("value").alias("members"))
    two_apart = F.bit_count(F.col("members")[0].bitwiseXOR(F.col("members")[1])) > distance
    buckets = buckets.where((F.size("members") > 1) & ~((F.size("members") == 2) & two_apart))

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            pairs = {pair for members in batch["members"]
                     for pair in spanning_links(np.asarray(members, np.int64), distance)}
            yield pd.DataFrame(sorted(pairs), columns=["a", "b"], dtype="int64")

    return buckets.select("members").mapInPandas(link, "a bigint, b bigint").distinct()


def near_duplicate_groups(documents: DataFrame, shingle: int = 4, distance: int = 4,
                          doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: doc_id, text_key, fingerprint, group and component_id.

    Documents belong to one group if a chain of fingerprints that differ in at
    most ``distance`` bits joins them; ``group`` is its smallest fingerprint and
    ``component_id`` its smallest doc_id (null if it has none).  Documents without
    words share fingerprint zero.  ``text_key`` tells rows that repeat a doc_id
    apart.  Fingerprints are stored once, and only distinct ones are compared.
    """
    spark = documents.sparkSession
    folder = run_dir(spark, "fingerprints")
    documents.select(F.col(doc_id).alias("doc_id"), text_key(F.col(doc_id), F.col(text)),
                     fingerprint(F.col(text), shingle).alias("fingerprint")).write.parquet(folder)
    prints = spark.read.parquet(folder)
    classes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    labels = connected_components(linked_fingerprints(classes.select("fingerprint"), distance))
    linked = classes.join(labels.toDF("fingerprint", "group"), "fingerprint")
    firsts = linked.groupBy("group").agg(F.min("first_id").alias("component_id"))
    moved = linked.join(firsts, "group").select("fingerprint", "group", "component_id")
    named = classes.join(moved, "fingerprint", "left").select(
        "fingerprint", F.coalesce("group", "fingerprint").alias("group"),
        F.when(F.col("group").isNull(), F.col("first_id")).otherwise(F.col("component_id"))
        .alias("component_id"))
    return prints.join(named, "fingerprint").select(
        "doc_id", "text_key", "fingerprint", "group", "component_id")


def text_key(doc_id: Column, text: Column) -> Column:
    """A hash that, next to the doc_id, names a document row even if ids repeat or are null."""
    return F.xxhash64(doc_id.isNull(), text).alias("text_key")


def drop_near_duplicates(documents: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """One document of each near-duplicate group, with its own columns.

    The document with the smallest doc_id stays (one without id only if no
    other has one).  Rows equal in doc_id and text count as one document.
    """
    groups = near_duplicate_groups(documents, shingle, distance)
    kept = groups.groupBy("group").agg(F.min(F.struct(
        F.col("doc_id").isNull(), F.coalesce("doc_id", F.lit(0)).alias("id"), "text_key"))
        .alias("k")).select(F.col("k.id").alias("__id"), F.col("k.text_key").alias("__key"))
    keyed = documents.select(
        F.struct(*documents.columns).alias("row"), F.coalesce("doc_id", F.lit(0)).alias("__id"),
        text_key(F.col("doc_id"), F.col("text")).alias("__key"))
    return keyed.join(kept, ["__id", "__key"], "left_semi").dropDuplicates(
        ["__id", "__key"]).select("row.*")
