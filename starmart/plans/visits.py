"""Stays of visitors: how many are present on a day, and how often they return.

A stay covers the days from ``arrdate`` to ``depdate``, both counted from
1960-01-01 and both included.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.dates import sas_date
from starmart.plans.estimates import traveller_linkage
from starmart.plans.staging import current_arrivals_of, with_staging
from starmart.sources.raw import read_raw

EPOCH = dt.date(1960, 1, 1)


def visitors_present_daily(current: DataFrame, first_day: str = "2016-01-01",
                           last_day: str = "2016-12-31") -> DataFrame:
    """Visitors present per destination state on each day from ``first_day`` to ``last_day``.

    ``present`` counts arrivals whose recorded stay covers the day, and
    ``no_departure`` those that came by then and have no departure.  Each
    arrival adds one where its stay starts and takes it back after it ends, so
    only these changes are grouped; running totals then span at most one row a
    day for each state.  A state seen on any arrival has every day.
    """
    first, last = ((dt.date.fromisoformat(day) - EPOCH).days for day in (first_day, last_day))
    arrived, left = F.col("arrdate"), F.col("depdate")
    start = F.greatest(arrived, F.lit(first))

    def change(day, present, missing):
        return F.struct(day.cast("int").alias("day"), F.lit(present).alias("present"),
                        F.lit(missing).alias("missing"))

    changes = F.when(left.isNull(), F.array(change(start, 0, 1))).when(
        left >= first, F.array(change(start, 1, 0), change(left + 1, -1, 0))).otherwise(
        F.array(change(F.lit(first), 0, 0)))
    stays = current.where(arrived.isNotNull() & (left.isNull() | (left >= arrived)))
    # The first day is listed for every state, with or without a change.
    listed = F.concat(F.array(change(F.lit(first), 0, 0)), changes)
    daily = stays.select("i94addr", F.inline(listed)).where(F.col("day") <= last).groupBy(
        "i94addr", "day").agg(F.sum("present").alias("present"), F.sum("missing").alias("missing"))
    by_day = Window.partitionBy("i94addr").orderBy("day")
    upto = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = daily.select(
        "i94addr", "day", F.lead("day", 1, last + 1).over(by_day).alias("until"),
        F.sum("present").over(upto).alias("present"), F.sum("missing").over(upto).alias("missing"))
    return totals.select(
        "i94addr", F.explode(F.sequence("day", F.col("until") - 1)).alias("day"), "present",
        "missing").select("i94addr", sas_date(F.col("day")).alias("day"), "present",
                          F.col("missing").alias("no_departure"))


def repeat_visits(current: DataFrame, travellers: DataFrame) -> DataFrame:
    """Visits of each traveller, numbered, with the days away before each.

    ``travellers`` gives the traveller_id of a cicid.  Records whose stays share a
    day, directly or through others, are one visit.  A record without a departure,
    or with one before its arrival, covers its arrival day.  Records are reduced
    to one row per traveller and arrival day first, so a window holds at most a
    row a day however many records a traveller has.
    """
    ends = F.greatest(F.col("arrdate"), F.coalesce("depdate", "arrdate"))
    days = (current.where(F.col("arrdate").isNotNull())
            .select("cicid", "arrdate", ends.alias("end"))
            .join(travellers.select("cicid", "traveller_id"), "cicid")
            .groupBy("traveller_id", "arrdate")
            .agg(F.max("end").alias("end"), F.count(F.lit(1)).alias("records")))
    by_day = Window.partitionBy("traveller_id").orderBy("arrdate")
    covered = F.max("end").over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    starts = days.withColumn("starts", F.coalesce(F.col("arrdate") > covered, F.lit(True)))
    numbered = starts.withColumn("visit_no", F.sum(F.col("starts").cast("int")).over(
        by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast("int"))
    visits = numbered.groupBy("traveller_id", "visit_no").agg(
        F.min("arrdate").alias("first"), F.max("end").alias("last"),
        F.sum("records").alias("records"))
    previous = F.lag("last").over(Window.partitionBy("traveller_id").orderBy("visit_no"))
    return visits.select("traveller_id", "visit_no", sas_date(F.col("first")).alias("first_day"),
                         sas_date(F.col("last")).alias("last_day"), "records",
                         (F.col("first") - previous).alias("days_away"))


def visitors_present_daily_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return visitors_present_daily(current_arrivals_of(spark, source_dir))


def repeat_visits_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return repeat_visits(current_arrivals_of(spark, source_dir),
                         traveller_linkage(read_raw(spark, source_dir, "arrivals")))


# Reference SQL (DuckDB) over the raw tables.
VISITORS_PRESENT_DAILY_SQL = with_staging("""
SELECT s.i94addr, CAST(d.day AS DATE) AS day,
       CAST(count(*) FILTER (WHERE a.depdate >= d.n) AS BIGINT) AS present,
       CAST(count(*) FILTER (WHERE a.cicid IS NOT NULL AND a.depdate IS NULL) AS BIGINT)
         AS no_departure
FROM (SELECT DISTINCT i94addr FROM current_arrivals
      WHERE arrdate IS NOT NULL AND (depdate IS NULL OR depdate >= arrdate)) s
CROSS JOIN (SELECT DATE '1960-01-01' + CAST(n AS INTEGER) AS day, n
            FROM range(20454, 20820) r(n)) d
LEFT JOIN (SELECT * FROM current_arrivals WHERE depdate IS NULL OR depdate >= arrdate) a
  ON a.i94addr IS NOT DISTINCT FROM s.i94addr AND a.arrdate <= d.n
GROUP BY s.i94addr, d.day
""")
