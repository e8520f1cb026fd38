"""Estimates that stay bounded however large a group grows.

Sketch aggregates (HyperLogLog++, quantile summaries) merge partially before
the shuffle, so a group holding a third of all rows still costs one small
sketch per task.  Where small answers must be exact, an exact pass runs only
on the groups the sketch proved small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.lookups import sized_broadcast


def approx_distinct_by_group(df: DataFrame, group: str, value: Column | str,
                             rsd: float = 0.01, exact_below: int = 1000) -> DataFrame:
    """Estimated distinct ``value`` per ``group``; exact where the estimate is small.

    Output: ``group``, ``estimate`` (double).  Nulls are not counted.
    """
    v = F.col(value) if isinstance(value, str) else value
    framed = df.select(F.col(group), v.alias("__v")).where(F.col("__v").isNotNull())
    sketch = framed.groupBy(group).agg(F.approx_count_distinct("__v", rsd).alias("__est"))
    small = sketch.where(F.col("__est") < exact_below).select(group)
    exact = (framed.join(sized_broadcast(small), group, "left_semi")
             .groupBy(group).agg(F.count_distinct("__v").alias("__exact")))
    joined = sketch.join(exact, group, "left")
    return joined.select(group, F.coalesce(F.col("__exact"), F.col("__est"))
                         .cast("double").alias("estimate"))


def approx_quantiles(df: DataFrame, group: str, value: str, probabilities: list[float],
                     accuracy: int = 10_000) -> DataFrame:
    """Exact count and approximate quantiles of ``value`` per ``group``.

    Each quantile is a value of the group, with rank error about
    ``1 / accuracy``.
    """
    quantiles = F.percentile_approx(value, probabilities, accuracy)
    return df.groupBy(group).agg(F.count(F.lit(1)).cast("bigint").alias("count"),
                                 quantiles.alias("quantiles"))


def heavy_hitters(df: DataFrame, keys: list[str], share: float) -> DataFrame:
    """Key combinations holding at least ``share`` of all rows, with their counts.

    Counts are exact: a partial aggregation per task, then one row per key
    combination after the shuffle.  The total is a one-row aggregate joined
    back by broadcast.
    """
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n"))
    total = df.agg(F.count(F.lit(1)).alias("__total"))
    return (counts.crossJoin(F.broadcast(total))
            .where(F.col("__n") >= F.lit(share) * F.col("__total"))
            .select(*keys, F.col("__n").cast("bigint").alias("count")))


def hash_uniform(seed: int, *columns: str) -> Column:
    """A repeatable pseudo-random number in [0, 1) from a row's values and a seed."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in columns])
    return F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)


def bernoulli_sample(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Each row kept with probability ``fraction``, decided by a hash of the row.

    The same rows come back for the same input and seed under any
    partitioning or row order.
    """
    return df.where(hash_uniform(seed, *df.columns) < fraction)
