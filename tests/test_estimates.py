"""Estimates against exact answers, the sample against its bounds, linkage by brute force."""

from __future__ import annotations

import math
import os

from starmart.plans import estimates
from starmart.plans.staging import stage_arrivals
from starmart.sources.raw import read_raw
from tests.support import duckdb_rows, with_star_free


def test_approx_distinct_travellers_within_error(spark, data_dir):
    source = os.path.join(data_dir, "odd")
    got = {r[0]: r[1] for r in estimates.approx_distinct_travellers_job(spark, source).collect()}
    _, exact = duckdb_rows(source, with_star_free(
        "SELECT i94port, count(DISTINCT admnum) FROM staged_arrivals "
        "WHERE i94port IS NOT NULL AND admnum IS NOT NULL GROUP BY 1"))
    assert len(got) == len(exact)
    for port, n in exact:
        assert got[port] == n if n < 100 else abs(got[port] - n) <= 0.05 * n


def test_approx_stay_quantiles_rank_error(spark, data_dir):
    source = os.path.join(data_dir, "sf0.01")
    got = {r["i94visa"]: r for r in estimates.approx_stay_quantiles_job(spark, source).collect()}
    _, stays = duckdb_rows(source, with_star_free(
        "SELECT i94visa, depdate - arrdate FROM current_arrivals WHERE arrdate IS NOT NULL "
        "AND depdate IS NOT NULL AND depdate >= arrdate"))
    groups: dict = {}
    for visa, stay in stays:
        groups.setdefault(visa, []).append(stay)
    assert set(got) == set(groups)
    for visa, values in groups.items():
        n = len(values)
        assert got[visa]["stays"] == n
        for q, name in ((0.5, "p50_days"), (0.9, "p90_days"), (0.99, "p99_days")):
            v = got[visa][name]
            assert v in values
            assert sum(x <= v for x in values) >= (q - 0.01) * n
            assert sum(x < v for x in values) <= (q + 0.01) * n


def test_heavy_hitters_bounds(spark, data_dir):
    source = os.path.join(data_dir, "odd")
    got = {(r[0], r[1]): r[2] for r in estimates.heavy_hitter_port_airlines_job(spark, source).collect()}
    _, counts = duckdb_rows(source, with_star_free(
        "SELECT i94port, airline, count(*) FROM current_arrivals "
        "WHERE i94port IS NOT NULL AND airline IS NOT NULL GROUP BY ALL"))
    total = sum(c for *_, c in counts)
    for port, airline, c in counts:
        if c >= 0.01 * total:
            assert abs(got[(port, airline)] - c) <= 0.001 * total
        if c < 0.005 * total:
            assert (port, airline) not in got


def test_stratified_sample_is_repeatable_and_bounded(spark, data_dir):
    source = os.path.join(data_dir, "sf0.01")
    staged = stage_arrivals(read_raw(spark, source, "arrivals"))
    first = estimates.stratified_sample_arrivals(staged, 0.05, 11)
    again = estimates.stratified_sample_arrivals(staged.repartition(5), 0.05, 11)
    assert sorted(map(tuple, first.collect()), key=str) == sorted(map(tuple, again.collect()), key=str)
    sizes = {r[0]: r[1] for r in staged.groupBy("i94mon").count().collect()}
    drawn = {r[0]: r[1] for r in first.groupBy("i94mon").count().collect()}
    for month, n in sizes.items():
        f = 0.05
        assert abs(drawn.get(month, 0) - n * f) <= 3 * math.sqrt(n * f * (1 - f)) + 1


def _union_find_travellers(rows):
    parent: dict = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    owner: dict = {}
    for cicid, admnum, insnum in rows:
        find(cicid)
        for key in ((("a", admnum) if admnum is not None and not math.isnan(admnum) else None),
                    (("i", insnum) if insnum is not None else None)):
            if key is not None:
                if key in owner:
                    union(owner[key], cicid)
                else:
                    owner[key] = cicid
    groups: dict = {}
    for node in parent:
        groups.setdefault(find(node), []).append(node)
    return {n: (min(g), len(g)) for g in groups.values() for n in g}


def test_traveller_linkage_matches_union_find(spark, data_dir):
    source = os.path.join(data_dir, "odd")
    raw = read_raw(spark, source, "arrivals")
    rows = [tuple(r) for r in raw.where("cicid IS NOT NULL")
            .select("cicid", "admnum", "insnum").collect()]
    expected = _union_find_travellers(rows)
    got = {r[0]: (r[1], r[2]) for r in estimates.traveller_linkage_job(spark, source).collect()}
    assert got == expected
    assert any(size > 1 for _, size in got.values())
