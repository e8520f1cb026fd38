"""Arrival totals for a dashboard, kept current by the records filed each day.

Totals are never counted again from all records.  A load finds the newest version of each
record before and after it; the old one takes its arrival back from the totals and the
new one adds its own.  So re-issued records move arrivals between totals, and a day loaded
twice changes nothing, since its records are already the newest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import sas_date
from starmart.operators.lookups import sized_broadcast
from starmart.plans.staging import current_arrivals, stage_arrivals, with_staging
from starmart.session import run_dir
from starmart.sources.raw import read_raw
from starmart.sources.tables import (
    finish_replacing,
    read_table,
    replace_together,
    stored_or_none,
    write_table,
)

KEYS = ["arrival_date", "i94addr", "i94visa"]
# Days at the end of the records that the job loads one at a time.
DAILY_LOADS = 3


def filing_day(rows: DataFrame) -> Column:
    """The day a record was filed; null if it is missing or can't be read."""
    return F.try_to_date(rows["dtadfile"], "yyyyMMdd")


def _counted(current: DataFrame, sign: int) -> DataFrame:
    """What each current record adds to the totals, or takes from them."""
    return current.select(
        sas_date(F.col("arrdate")).alias("arrival_date"), "i94addr", "i94visa",
        F.lit(sign).cast("bigint").alias("arrivals"),
        F.when(F.col("depdate").isNotNull(), sign).otherwise(0).cast("bigint").alias("departed"))


def load_records(spark: SparkSession, records: DataFrame, root: str) -> None:
    """Fold staged ``records``, usually of one filing day, into the totals below ``root``.

    Each load stores its own records and leaves those of earlier loads as they are; only
    the totals of arrival months that change are replaced.  The list of finished loads and
    the totals change together: a load that stopped is finished or dropped by the next one.
    """
    finish_replacing(spark, root, "dashboard")
    finished = stored_or_none(spark, root, "dashboard_loads")
    number = finished.count() if finished is not None else 0
    # Versions are compared only after their shuffle, since most cicids come once.
    write_table(current_arrivals(records.repartition("cicid")), root,
                f"dashboard_records/load={number}")
    new = read_table(spark, root, f"dashboard_records/load={number}")
    before, after = new.limit(0), new
    if number:
        known = read_table(spark, root, "dashboard_records").where(F.col("load") < number)
        loaded = sized_broadcast(new.select("cicid"))
        # Stored first, since the earlier versions are needed twice.
        write_table(current_arrivals(known.select(*new.columns).join(loaded, "cicid", "left_semi")),
                    root, "dashboard_before")
        before = read_table(spark, root, "dashboard_before")
        after = current_arrivals(before.unionByName(new))

    changes = _counted(before, -1).unionByName(_counted(after, 1)).groupBy(*KEYS).agg(
        F.sum("arrivals").alias("arrivals"), F.sum("departed").alias("departed")).where(
        "arrivals <> 0 OR departed <> 0").withColumn(
        "arrival_month", F.coalesce(F.date_format("arrival_date", "yyyyMM"), F.lit("none")))
    totals = stored_or_none(spark, root, "dashboard_totals")
    if totals is not None:
        # Stored first, since the changes are needed twice.
        write_table(changes, root, "dashboard_changes")
        changes = read_table(spark, root, "dashboard_changes")
        months = changes.select("arrival_month").distinct()
        changes = changes.unionByName(totals.withColumn(
            "arrival_month", F.col("arrival_month").cast("string")).join(
            months, "arrival_month", "left_semi"))
    changed = changes.groupBy(*KEYS, "arrival_month").agg(
        F.sum("arrivals").alias("arrivals"), F.sum("departed").alias("departed"))
    load = spark.createDataFrame([(number, new.count())], "load int, cicids bigint")
    replace_together(spark, root, "dashboard", {
        "dashboard_totals": (changed, "arrival_month"), "dashboard_loads": (load, "load")})


def read_totals(spark: SparkSession, root: str) -> DataFrame:
    """Arrivals and departed visitors per arrival day, destination state and visa category."""
    return read_table(spark, root, "dashboard_totals").where("arrivals > 0").select(
        *KEYS, "arrivals", "departed")


def dashboard_daily_refresh_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the history at once, then the last days one at a time, the last of them twice."""
    root = run_dir(spark, "dashboard")
    staged = stage_arrivals(read_raw(spark, source_dir, "arrivals"))
    write_table(staged.withColumn("filed", filing_day(staged)), root, "staged_arrivals")
    stored = read_table(spark, root, "staged_arrivals")
    days = [row.filed for row in stored.where("filed IS NOT NULL").select("filed").distinct()
            .orderBy(F.desc("filed")).limit(DAILY_LOADS).collect()][::-1]
    history = stored.where(F.col("filed").isNull() | (F.col("filed") < F.lit(days[0]))) \
        if days else stored
    load_records(spark, history.drop("filed"), root)
    for day in [*days, *days[-1:]]:
        load_records(spark, stored.where(F.col("filed") == F.lit(day)).drop("filed"), root)
    return read_totals(spark, root)


# Reference SQL (DuckDB): the totals counted afresh from all records.
DASHBOARD_TOTALS_SQL = with_staging("""
SELECT DATE '1960-01-01' + arrdate AS arrival_date, i94addr, i94visa,
       CAST(count(*) AS BIGINT) AS arrivals, CAST(count(depdate) AS BIGINT) AS departed
FROM current_arrivals GROUP BY ALL
""")
