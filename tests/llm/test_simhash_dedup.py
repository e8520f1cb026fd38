"""SimHash fingerprints and groups, against all pairs of small tables.  All texts are made up."""

from __future__ import annotations

import random

import numpy as np
import xxhash
from pyspark.sql import functions as F

from starmart.llm.simhash_dedup import (
    deletion_variants,
    drop_near_duplicates,
    linked_fingerprints,
    near_duplicate_groups,
    simhash,
    spanning_links,
)


def plain_simhash(text, size=4):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split()
    shingles = [" ".join(words[i:i + size]) for i in range(max(len(words) - size + 1, 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles] if words else []
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def groups_of(values, distance):
    """Smallest member reachable from each value, found by comparing all pairs."""
    label = {value: value for value in values}
    changed = True
    while changed:
        changed = False
        for a in values:
            for b in values:
                if (a ^ b).bit_count() <= distance and label[b] < label[a]:
                    label[a], changed = label[b], True
    return label


def test_fingerprints_follow_their_definition(spark):
    texts = [None, "", "  ", "One", "one two three", "a b C d é f g", "x " * 50, "w1 w2 w3 w4 w5"]
    for text in texts:
        assert simhash(text) % 2**64 == plain_simhash(text)
    hashed = spark.createDataFrame([("a b c d",)], "t string").select(F.xxhash64("t")).first()[0]
    assert simhash("A b c d") == hashed


def test_near_values_share_a_variant_and_links_keep_chains(spark):
    draw = random.Random(3)
    values = []
    for _ in range(12):
        value = draw.getrandbits(63)
        for _ in range(12):
            values.append(value)
            for bit in draw.sample(range(63), draw.randrange(7)):
                value ^= 1 << bit
    df = spark.createDataFrame([(v,) for v in values], "v bigint")
    variants = {v: {tuple(k) for k in keys} for v, keys in
                df.select("v", deletion_variants(F.col("v"), 4)).collect()}
    for a in values:
        assert all(variants[a] & variants[b] for b in values if (a ^ b).bit_count() <= 4)
    links = [tuple(row) for row in linked_fingerprints(df).collect()]
    assert all((a ^ b).bit_count() <= 4 for a, b in links)
    expected = groups_of(sorted(set(values)), 4)
    label = {v: v for v in values}
    for _ in values:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    assert label == expected


def test_a_dense_group_gives_one_link_per_member():
    values = np.array([0] + [1 << b for b in range(60)] * 2, np.int64)
    assert len(list(spanning_links(values, 4))) == 60


def test_documents_group_by_smallest_id_and_one_stays(spark):
    base = " ".join(f"word{i}" for i in range(300))
    rows = [(5, base, 1), (3, base.upper(), 1), (9, "something else entirely here now", 1),
            (7, None, 1), (8, "", 1), (None, "only here without an id ok", 1), (9, None, 2),
            (5, base, 1)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, fingerprint int")
    found = near_duplicate_groups(df).select("doc_id", "component_id").collect()
    assert sorted(found, key=str) == sorted(
        [(5, 3), (5, 3), (3, 3), (9, 9), (7, 7), (8, 7), (None, None), (9, 7)], key=str)
    kept = drop_near_duplicates(df)
    assert kept.columns == df.columns
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == sorted([
        (0, "only here without an id ok"), (3, base.upper()), (7, None),
        (9, "something else entirely here now")], key=lambda r: r[0])
    assert drop_near_duplicates(df.limit(0)).count() == 0
