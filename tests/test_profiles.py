"""Profiling jobs against reference SQL and hand-built edge cases."""

from __future__ import annotations

import math
import os

import pyarrow as pa
import pytest
from tests.support import assert_matches_sql


def test_drop_sparse_columns_and_empty_rows(spark):
    from starmart.operators.cleaning import drop_empty_rows, drop_sparse_columns
    rows = [(i, None if i < 8 else 1.0, None if i < 9 else "x", None) for i in range(10)]
    df = spark.createDataFrame(rows, "k int, a double, b string, c string")
    kept = drop_sparse_columns(df)
    assert kept.columns == ["k", "a"]
    assert drop_sparse_columns(df, keep=["b"]).columns == ["k", "a", "b"]
    empty = spark.createDataFrame([], "a int, b int")
    assert drop_sparse_columns(empty).columns == ["a", "b"]
    only_dropped = spark.createDataFrame([(None, "x"), (1, None)], "a int, b string")
    assert drop_empty_rows(only_dropped.select("a")).count() == 1


def test_arrivals_lose_their_sparse_columns(spark, data_dir):
    from starmart.plans.staging import arrivals_without_sparse_columns_job
    out = arrivals_without_sparse_columns_job(spark, os.path.join(data_dir, "odd"))
    assert {"occup", "entdepu", "insnum"}.isdisjoint(out.columns)
    assert "cicid" in out.columns and "visapost" in out.columns
