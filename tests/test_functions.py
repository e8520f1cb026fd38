"""Column expressions at their edges."""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from starmart.functions import rounded_mean, unsigned_decimal_failure
from starmart.operators.graph import connected_components, links_through_keys


def test_a_mean_just_below_a_half_is_rounded_once(spark):
    # 40,000 made-up readings with mean 5.004999975, and their negatives.
    df = spark.range(40_000).select(
        F.when(F.col("id") == 0, 5.004).otherwise(5.005).alias("x"))
    found = df.agg(rounded_mean("x", 3), rounded_mean(-F.col("x"), 3),
                   rounded_mean(F.lit(None).cast("double"), 3)).first()
    assert tuple(found) == (5.0, -5.0, None)
    assert df.limit(0).agg(rounded_mean("x")).first()[0] is None
    halves = spark.createDataFrame([(0.005,), (0.005,)], "x double")
    assert tuple(halves.agg(rounded_mean("x", 3), rounded_mean(-F.col("x"), 3)).first()) == (
        0.01, -0.01)


def test_unsigned_decimals(spark):
    texts = {"12": False, "12.": False, ".5": False, "1.5": False, "12\n": True, ".": True,
             "": True, "-1": True, "1e5": True, " 1": True, "1.2.3": True, "٣": True, None: None}
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    found = df.select("text", unsigned_decimal_failure("text", StringType())).collect()
    assert {row[0]: row[1] for row in found} == texts


def test_a_long_chain_is_one_component(spark):
    chain = spark.range(3000).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    both = chain.union(spark.createDataFrame([(9001, 9000), (7000, 7000)], "a bigint, b bigint"))
    found = {row.node: row.component for row in connected_components(both).collect()}
    assert found == {**{i: 0 for i in range(3001)}, 9000: 9000, 9001: 9000}
    pairs = spark.createDataFrame([(1, "x"), (2, "x"), (2, "y"), (3, None), (4, "z")],
                                  "node bigint, key string")
    assert [tuple(row) for row in links_through_keys(pairs).collect()] == [(2, 1)]
