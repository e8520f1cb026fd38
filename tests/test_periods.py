"""Profiles of spans of months, against exact counts over the rows themselves."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from starmart.plans import periods
from starmart.session import run_dir
from starmart.sources.raw import read_raw


def by_key(df):
    return {tuple(row)[:3]: tuple(row)[3:] for row in df.collect()}


def test_many_values_empty_texts_and_a_month_loaded_again(spark):
    def month(number, start, count):
        return spark.range(start, start + count).select(
            F.lit(2016.0).alias("i94yr"), F.lit(number + 0.5).alias("i94mon"), "id",
            F.when(F.col("id") % 3 > 0, F.when(F.col("id") % 3 == 1, "").otherwise("a")).alias("t"),
            F.when(F.col("id") % 2 == 0, float("nan")).otherwise(-0.0).alias("x"))

    root = run_dir(spark, "periods-test")
    for rows in (month(1, 0, 300_000), month(2, 200_000, 300_000), month(13, 0, 10),
                 month(1, 0, 300_000)):
        periods.store_summaries(rows, root)
    found = by_key(periods.profile_spans(spark, root, periods.all_spans(spark, root)))
    assert {key[:2] for key in found} == {(201601, 201601), (201601, 201602), (201602, 201602)}
    assert found[201601, 201602, "id"] == (600_000, 0, pytest.approx(500_000, rel=0.03))
    assert found[201601, 201602, "t"] == (600_000, 200_000, 3)
    assert found[201601, 201601, "x"] == (300_000, 150_000, 2)
