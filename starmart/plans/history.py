"""The history of arrival records: every version with the days it was current.

It also tells what was known of the arrivals on a past day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.plans.refresh import add_rows, extract_months, merge_added
from starmart.plans.staging import (
    CURRENT_ARRIVALS_SQL,
    record_keys,
    stage_arrivals,
    typed_arrivals_job,
    version_order,
    with_staging,
)
from starmart.session import run_dir
from starmart.sources.raw import read_raw
from starmart.sources.tables import read_table, write_table

# A change in one of these columns starts a new version of a record.
TRACKED = ["i94port", "i94addr", "dtaddto", "depdate", "matflag"]


def dated_records(rows: DataFrame) -> DataFrame:
    """The newest row of each cicid and filing day, with the version it belongs to.

    Adds ``filed`` (``dtadfile`` as a date), ``starts_version`` and ``valid_to``, the day
    the next version starts.  Rows without a cicid or a readable day are left out.
    A record has at most one row a day, which bounds the windows.
    """
    keys = record_keys(rows)
    names = [name for name in rows.columns if name not in keys]
    filed = F.try_to_date(F.col("dtadfile"), "yyyyMMdd")
    newest = (rows.where(F.col("cicid").isNotNull() & filed.isNotNull())
              .groupBy(*keys, filed.alias("filed"))
              .agg(F.max(version_order(rows)).alias("v"))
              .select(*keys, "filed", *[F.col(f"v.{name}").alias(name) for name in names]))
    by_day = Window.partitionBy(*keys).orderBy("filed")
    tracked = F.struct(*TRACKED)
    changed = ~tracked.eqNullSafe(F.lag(tracked).over(by_day))
    marked = newest.withColumn("starts_version", changed)
    later = F.min(F.when(F.col("starts_version"), F.col("filed"))).over(
        by_day.rowsBetween(1, Window.unboundedFollowing))
    return marked.withColumn("valid_to", later)


def merge_into_history(spark: SparkSession, batch: DataFrame, root: str) -> None:
    """Add staged rows to the history stored below ``root``, which merges them when it is read.

    A newer version closes the one before it.  Rows that came late, or come
    again, give the same history as rows loaded once and in order, since a row is
    stored for each day a record was filed.
    """
    add_rows(batch, root, "history")


def read_history(spark: SparkSession, root: str) -> DataFrame:
    """One row per version of each record: when it was current, and its tracked columns."""
    merge_added(spark, root, "history", dated_records)
    return read_table(spark, root, "history").where("starts_version").select(
        "cicid", F.col("filed").alias("valid_from"), "valid_to", *TRACKED)


def arrival_history_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge every extract month of the raw arrivals into a stored history."""
    root = run_dir(spark, "history")
    staged = stage_arrivals(read_raw(spark, source_dir, "arrivals"))
    write_table(staged, root, "staged_arrivals")
    stored = read_table(spark, root, "staged_arrivals")
    for month in extract_months(stored):
        merge_into_history(spark, stored.where(F.col("i94mon").eqNullSafe(month)), root)
    return read_history(spark, root)


# The last day of each month of 2016.
MONTH_ENDS = tuple(dt.date(2016 + month // 12, month % 12 + 1, 1) - dt.timedelta(1)
                   for month in range(1, 13))
DAY_ZERO = dt.date(1960, 1, 1)


def arrivals_as_known(staged: DataFrame,
                      report_days: tuple[dt.date, ...] = MONTH_ENDS) -> DataFrame:
    """Arrivals and departures per state up to each report day: as known then, and as known now.

    A record is known from the day it was filed until a newer one of the same cicid is.
    Days become places in the list of report days, and equal records are counted
    before any of them is repeated for each report day.  Rows without a cicid or a
    readable day are left out; a null date has not happened.
    """
    ordered = sorted(set(report_days))
    numbers = F.array(*[F.lit((day - DAY_ZERO).days) for day in ordered]).cast("array<int>")

    def place(day):
        """How many report days come before ``day``: the first that sees it; all for null."""
        return F.when(day.isNull(), len(ordered)).otherwise(
            F.size(F.filter(numbers, lambda report: report < day)))

    filed = F.date_diff(F.try_to_date(F.col("dtadfile"), "yyyyMMdd"), F.lit(DAY_ZERO))
    # Both steps below then work within the same partitions.
    newest = (staged.where(F.col("cicid").isNotNull() & filed.isNotNull()).repartition("cicid")
              .groupBy("cicid", filed.alias("filed")).agg(F.max(version_order(staged)).alias("v")))
    replaced = F.lead("filed").over(Window.partitionBy("cicid").orderBy("filed"))
    counted = newest.select(
        F.col("v.i94addr").alias("i94addr"), place(F.col("filed")).alias("known"),
        place(replaced).alias("replaced"), replaced.isNull().alias("newest"),
        place(F.col("v.arrdate")).alias("arrived"), place(F.col("v.depdate")).alias("departed"),
    ).groupBy("i94addr", "known", "replaced", "newest", "arrived", "departed").count()
    days = F.array(*[F.lit(day) for day in ordered]).cast("array<date>")
    reports = counted.select("*", F.posexplode(days).alias("at", "report_day")).where(
        "arrived <= at AND (newest OR known <= at AND at < replaced)")

    def total(condition):
        return F.sum(F.when(F.expr(condition), F.col("count")).otherwise(0))

    return reports.groupBy("report_day", "i94addr").agg(
        total("known <= at AND at < replaced").alias("arrivals_known"),
        total("known <= at AND at < replaced AND departed <= at").alias("departures_known"),
        total("newest").alias("arrivals_now"),
        total("newest AND departed <= at").alias("departures_now"))


def arrivals_as_known_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Arrivals per state as known at each month's end of 2016, beside today's figures.

    Repeated rows don't matter to the newest versions, so they are not looked for first.
    """
    return arrivals_as_known(typed_arrivals_job(spark, source_dir))


# Reference SQL (DuckDB) over the raw tables.
ARRIVAL_HISTORY_SQL = with_staging("""
SELECT cicid, filed AS valid_from,
       lead(filed) OVER (PARTITION BY cicid ORDER BY filed) AS valid_to,
       i94port, i94addr, dtaddto, depdate, matflag
FROM (SELECT *, row_number() OVER w AS n, lag(i94port) OVER w AS p1, lag(i94addr) OVER w AS p2,
             lag(dtaddto) OVER w AS p3, lag(depdate) OVER w AS p4, lag(matflag) OVER w AS p5
      FROM (SELECT *, row_number() OVER (
              PARTITION BY cicid, filed
              ORDER BY i94mon DESC NULLS LAST, depdate DESC NULLS LAST, i94yr DESC NULLS LAST,
                       i94cit DESC NULLS LAST, i94res DESC NULLS LAST, i94port DESC NULLS LAST,
                       arrdate DESC NULLS LAST, i94mode DESC NULLS LAST, i94addr DESC NULLS LAST,
                       i94bir DESC NULLS LAST, i94visa DESC NULLS LAST, "count" DESC NULLS LAST,
                       visapost DESC NULLS LAST, entdepa DESC NULLS LAST,
                       entdepd DESC NULLS LAST, matflag DESC NULLS LAST,
                       biryear DESC NULLS LAST, dtaddto DESC NULLS LAST) AS rn
            FROM (SELECT *, CAST(try_strptime(dtadfile, '%Y%m%d') AS DATE) AS filed
                  FROM staged_arrivals WHERE cicid IS NOT NULL) f
            WHERE filed IS NOT NULL) r
      WHERE rn = 1
      WINDOW w AS (PARTITION BY cicid ORDER BY filed)) v
WHERE n = 1 OR i94port IS DISTINCT FROM p1 OR i94addr IS DISTINCT FROM p2
   OR dtaddto IS DISTINCT FROM p3 OR depdate IS DISTINCT FROM p4 OR matflag IS DISTINCT FROM p5
""")


def _versions_sql(day: dt.date, known_by: str, is_known: int) -> str:
    filed = "CAST(try_strptime(dtadfile, '%Y%m%d') AS DATE)"
    newest = CURRENT_ARRIVALS_SQL.replace("WHERE cicid IS NOT NULL",
                                          f"WHERE cicid IS NOT NULL AND {filed} <= DATE '{known_by}'")
    return (f"SELECT DATE '{day}' AS report_day, i94addr, {is_known} AS known, "
            f"coalesce(depdate <= {(day - DAY_ZERO).days}, false) AS departed "
            f"FROM ({newest}) v WHERE arrdate <= {(day - DAY_ZERO).days}")


# The newest versions are chosen anew for each report day.
ARRIVALS_AS_KNOWN_SQL = with_staging(f"""
SELECT report_day, i94addr,
       count(*) FILTER (WHERE known = 1) AS arrivals_known,
       count(*) FILTER (WHERE known = 1 AND departed) AS departures_known,
       count(*) FILTER (WHERE known = 0) AS arrivals_now,
       count(*) FILTER (WHERE known = 0 AND departed) AS departures_now
FROM ({" UNION ALL ".join(_versions_sql(day, known_by, is_known) for day in MONTH_ENDS
                          for known_by, is_known in ((str(day), 1), ("9999-12-31", 0)))}) r
GROUP BY report_day, i94addr
""")
