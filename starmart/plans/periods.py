"""Profiles of any span of extract months, from one small stored summary a month.

A summary holds, for each column, the rows, the missing values and a sketch of the
distinct values.  Sketches of several months merge into that of the whole span, so a
long history is profiled without reading it again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.columns import is_missing, truncate_to
from starmart.operators.profiling import normalized_value
from starmart.session import run_dir
from starmart.sources.raw import read_raw
from starmart.sources.tables import read_table, write_table

# Buckets of a sketch, as a power of two: a standard error of 0.6 %, and at most 32 kB
# for each month and column.  Up to some thousand values a sketch lists them all.
SKETCH_BUCKETS = 15
SUMMARIES = "month_summaries"


def extract_month(year: str = "i94yr", month: str = "i94mon") -> Column:
    """The extract month as year * 100 + month; null unless the month is from 1 to 12."""
    number = truncate_to(month, "int")
    return F.when(number.between(1, 12), truncate_to(year, "int") * 100 + number)


def summarize_months(rows: DataFrame) -> DataFrame:
    """One row per extract month and column: its rows, missing values and sketch.

    All columns are measured in one pass.  Tasks send one sketch for each of their months and
    columns, however many rows a month has.
    """
    fields = rows.schema.fields
    # An empty text would not count, so each value gets a mark in front.
    measures = [measure for at, field in enumerate(fields) for measure in (
        F.count_if(is_missing(field.name, field.dataType)).alias(f"__missing_{at}"),
        F.hll_sketch_agg(F.concat(F.lit("="), normalized_value(field.name, field.dataType)),
                         SKETCH_BUCKETS).alias(f"__sketch_{at}"))]
    months = (rows.withColumn("__month", extract_month()).where("__month IS NOT NULL")
              .groupBy("__month").agg(F.count(F.lit(1)).alias("row_count"), *measures))
    return months.select(F.col("__month").alias("extract_month"), "row_count", F.inline(F.array(*[
        F.struct(F.lit(field.name).alias("column_name"), F.col(f"__missing_{at}").alias("missing"),
                 F.col(f"__sketch_{at}").alias("sketch")) for at, field in enumerate(fields)])))


def store_summaries(rows: DataFrame, root: str) -> None:
    """Summarize the months of ``rows`` below ``root``; a month stored before is replaced.

    ``rows`` must hold each of its months whole.
    """
    write_table(summarize_months(rows).repartition("extract_month"), root, SUMMARIES,
                partition_by=("extract_month",), replace_partitions=True)


def all_spans(spark: SparkSession, root: str) -> DataFrame:
    """Every pair of stored months of which the first is not the later one."""
    months = read_table(spark, root, SUMMARIES).select("extract_month").distinct()
    last = months.select(F.col("extract_month").alias("last_month"))
    return months.withColumnRenamed("extract_month", "first_month").join(
        F.broadcast(last), F.col("first_month") <= F.col("last_month"))


def profile_spans(spark: SparkSession, root: str, spans: DataFrame) -> DataFrame:
    """The profile of each of ``spans`` (first_month, last_month), from stored summaries alone.

    Rows and missing values are exact.  Missing values together count as one distinct value.
    A span without stored months gives no rows.
    """
    stored = read_table(spark, root, SUMMARIES)
    within = F.col("extract_month").between(F.col("first_month"), F.col("last_month"))
    missing = F.sum("missing")
    distinct = F.hll_sketch_estimate(F.hll_union_agg("sketch")) + (missing > 0).cast("int")
    return (stored.join(F.broadcast(spans.distinct()), within)
            .groupBy("first_month", "last_month", "column_name")
            .agg(F.sum("row_count").alias("row_count"), missing.alias("missing"),
                 distinct.cast("double").alias("estimated_distinct")))


def profile_by_period_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarize the raw arrivals month by month, then profile every span of months."""
    root = run_dir(spark, "periods")
    arrivals = read_raw(spark, source_dir, "arrivals")
    found = arrivals.select(extract_month().alias("month")).dropna().distinct().collect()
    if not found:
        store_summaries(arrivals, root)
        return spark.createDataFrame([], "first_month int, last_month int, column_name string, "
                                         "row_count bigint, missing bigint, estimated_distinct double")
    for (month,) in sorted(found):
        # The range lets the scan skip files and row groups of other months.
        in_month = (F.col("i94mon") >= month % 100) & (F.col("i94mon") < month % 100 + 1)
        store_summaries(arrivals.where(in_month & (extract_month() == month)), root)
    return profile_spans(spark, root, all_spans(spark, root))
