"""Approximate and sampled views of arrivals, and traveller linkage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.graph import connected_components, links_through_keys
from starmart.operators.sketches import (
    approx_distinct_by_group,
    approx_quantiles,
    bernoulli_sample,
    heavy_hitters,
)
from starmart.plans.arrivals import stays
from starmart.plans.codes import stored_staged_arrivals
from starmart.plans.staging import current_arrivals, stage_arrivals
from starmart.session import run_dir
from starmart.sources.raw import read_raw


def approx_distinct_travellers(staged: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct admission numbers per port (exact below a thousand)."""
    rows = staged.where(F.col("i94port").isNotNull() & F.col("admnum").isNotNull())
    out = approx_distinct_by_group(rows, "i94port", "admnum", rsd=rsd)
    return out.select("i94port", F.col("estimate").alias("estimated_travellers"))


def approx_stay_quantiles(current: DataFrame) -> DataFrame:
    """Exact stay count and approximate median, 90th and 99th percentile per visa category."""
    out = approx_quantiles(stays(current), "i94visa", "stay", [0.5, 0.9, 0.99])
    return out.select("i94visa", F.col("count").alias("stays"),
                      *[F.col("quantiles")[i].cast("int").alias(name)
                        for i, name in enumerate(["p50_days", "p90_days", "p99_days"])])


def heavy_hitter_port_airlines(current: DataFrame, share: float = 0.01) -> DataFrame:
    """Port and carrier pairs carrying at least ``share`` of the arrivals with both set."""
    rows = current.where(F.col("i94port").isNotNull() & F.col("airline").isNotNull())
    out = heavy_hitters(rows, ["i94port", "airline"], share)
    return out.select("i94port", "airline", F.col("count").alias("estimated_arrivals"))


def stratified_sample_arrivals(staged: DataFrame, fraction: float = 0.01,
                               seed: int = 42) -> DataFrame:
    """A repeatable sample drawing the same fraction from every extract month.

    Every row is kept with the same probability, so each month's sample is
    a binomial draw of its rows.
    """
    return bernoulli_sample(staged, fraction, seed)


def traveller_linkage(raw: DataFrame) -> DataFrame:
    """Group arrival records into travellers linked by admission or INS numbers.

    Records sharing an admission number or an INS number, directly or through
    a chain, belong to one traveller, identified by its smallest cicid.
    """
    rows = raw.where(F.col("cicid").isNotNull())
    admission = rows.where(F.col("admnum").isNotNull() & ~F.isnan("admnum")).select(
        "cicid", F.concat(F.lit("a:"), (F.col("admnum") + F.lit(0.0)).cast("string")).alias("key"))
    ins = rows.where(F.col("insnum").isNotNull()).select(
        "cicid", F.concat(F.lit("i:"), F.col("insnum")).alias("key"))
    links = links_through_keys(admission.unionByName(ins), "cicid", "key")
    linked = connected_components(links).toDF("cicid", "traveller_id")
    sizes = linked.groupBy("traveller_id").agg(F.count(F.lit(1)).alias("traveller_size"))
    found = linked.join(sizes, "traveller_id")
    return rows.select("cicid").distinct().join(found, "cicid", "left").select(
        "cicid", F.coalesce("traveller_id", "cicid").alias("traveller_id"),
        F.coalesce("traveller_size", F.lit(1)).cast("bigint").alias("traveller_size"))


def _staged(spark: SparkSession, source_dir: str) -> DataFrame:
    return stage_arrivals(read_raw(spark, source_dir, "arrivals"))


def approx_distinct_travellers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage and store the arrivals, then estimate travellers per port.

    The estimate reads its input twice (sketch, then exact small groups), so
    it reads a stored staged table rather than recomputing staging.
    """
    staged = stored_staged_arrivals(spark, source_dir, run_dir(spark, "travellers"))
    return approx_distinct_travellers(staged)


def approx_stay_quantiles_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_stay_quantiles(current_arrivals(_staged(spark, source_dir)))


def heavy_hitter_port_airlines_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return heavy_hitter_port_airlines(current_arrivals(_staged(spark, source_dir)))


def stratified_sample_arrivals_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return stratified_sample_arrivals(_staged(spark, source_dir))


def traveller_linkage_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return traveller_linkage(read_raw(spark, source_dir, "arrivals"))
