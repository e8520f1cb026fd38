"""Reports over arrivals: counts, rankings, shares, stays and data-quality views.

Most reports read the current arrivals (one newest row per cicid), so each
row counts one cicid.  Every report aggregates first and only then applies a
window, so window partitions hold aggregated rows (ports, days, classes), not
raw arrivals, and stay small however skewed the ports are.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.dates import sas_date
from starmart.plans.staging import current_arrivals, stage_arrivals, with_staging
from starmart.sources.raw import read_raw


def _count(name: str = "arrivals") -> Column:
    return F.count(F.lit(1)).cast("bigint").alias(name)


def _arrival_date() -> Column:
    return sas_date(F.col("arrdate"))


def arrivals_by_port_month(current: DataFrame) -> DataFrame:
    """Arrivals per port and calendar month of arrival (late records in their month)."""
    d = _arrival_date()
    return current.groupBy(
        "i94port", F.year(d).alias("year"), F.month(d).alias("month")).agg(_count())


def arrivals_by_residence_month(current: DataFrame) -> DataFrame:
    """Arrivals per residence country code and calendar month of arrival."""
    d = _arrival_date()
    return current.groupBy(
        "i94res", F.year(d).alias("year"), F.month(d).alias("month")).agg(_count())


def top_ports_by_month(current: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` ports with most arrivals in each calendar month, ranked."""
    d = _arrival_date()
    counts = (current.where(F.col("i94port").isNotNull() & F.col("arrdate").isNotNull())
              .groupBy(F.year(d).alias("year"), F.month(d).alias("month"), "i94port")
              .agg(_count()))
    order = Window.partitionBy("year", "month").orderBy(F.desc("arrivals"), F.asc("i94port"))
    ranked = counts.withColumn("rank", F.row_number().over(order).cast("int"))
    return ranked.where(F.col("rank") <= k).select("year", "month", "rank", "i94port",
                                                   "arrivals")


def share_within(counts: DataFrame, group: str, count: str = "arrivals") -> Column:
    """Share of ``count`` within its ``group`` (a window over aggregated rows)."""
    total = F.sum(count).over(Window.partitionBy(group))
    return (F.col(count) / total).alias("share")


def visa_mix_by_state(current: DataFrame) -> DataFrame:
    """Arrivals per destination state code and class of admission, with shares."""
    counts = current.groupBy("i94addr", "visatype").agg(_count())
    return counts.select("i94addr", "visatype", "arrivals", share_within(counts, "i94addr"))


def airline_share_by_port(current: DataFrame) -> DataFrame:
    """Arrivals per port and carrier, with each carrier's share of the port."""
    counts = current.where(F.col("i94port").isNotNull()).groupBy("i94port", "airline").agg(_count())
    return counts.select("i94port", "airline", "arrivals", share_within(counts, "i94port"))


def mode_mix_by_port(current: DataFrame) -> DataFrame:
    """Arrivals per port and mode of transport (a missing mode is its own group)."""
    counts = current.where(F.col("i94port").isNotNull()).groupBy("i94port", "i94mode").agg(_count())
    return counts.select("i94port", "i94mode", "arrivals", share_within(counts, "i94port"))


def stays(current: DataFrame) -> DataFrame:
    """Recorded stays: ``depdate - arrdate`` days where departure is not before arrival."""
    return (current.where(F.col("arrdate").isNotNull() & F.col("depdate").isNotNull()
                          & (F.col("depdate") >= F.col("arrdate")))
            .select("i94visa", (F.col("depdate") - F.col("arrdate")).alias("stay")))


def lower_median(values: DataFrame, group: str, value: str) -> DataFrame:
    """Per group, the smallest value with at least half of the values at or below it.

    Values are first counted per distinct value, so each window partition
    holds one row per distinct value of the group, not one per row.
    """
    per_value = values.groupBy(group, value).agg(F.count(F.lit(1)).alias("__n"))
    running = Window.partitionBy(group).orderBy(value).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(group)
    cum = per_value.select(group, value, F.sum("__n").over(running).alias("__cum"),
                           F.sum("__n").over(whole).alias("__total"))
    return (cum.where(2 * F.col("__cum") >= F.col("__total"))
            .groupBy(group).agg(F.min(value).alias("median")))


def stay_length_stats(current: DataFrame) -> DataFrame:
    """Stay count, mean, minimum, maximum and lower median per visa category."""
    s = stays(current)
    basic = s.groupBy("i94visa").agg(
        F.count(F.lit(1)).cast("bigint").alias("stays"),
        F.avg("stay").alias("mean_days"),
        F.min("stay").cast("int").alias("min_days"),
        F.max("stay").cast("int").alias("max_days"))
    median = lower_median(s, "i94visa", "stay")
    joined = basic.join(median, basic["i94visa"].eqNullSafe(median["i94visa"]), "left")
    return joined.select(basic["i94visa"], "stays", "mean_days", "min_days", "max_days",
                         F.col("median").cast("int").alias("median_days"))


def overstay_report(current: DataFrame, as_of: dt.date | str = "2017-01-01") -> DataFrame:
    """Arrivals that left after their admitted-until date, or are still due to leave.

    ``late_departure``: departed after the admitted-until date.  ``no_departure``:
    no departure and admitted until a day before ``as_of``.  ``D/S`` and
    unreadable dates are excluded.
    """
    as_of_day = F.lit(str(as_of)).cast("date")
    until = F.try_to_date(F.col("dtaddto"), "MMddyyyy")
    left = sas_date(F.col("depdate"))
    framed = current.select("cicid", "i94port", "visatype", "depdate",
                            until.alias("admitted_until"), left.alias("departure_date"))
    late = (F.col("depdate").isNotNull()
            & (F.col("departure_date") > F.col("admitted_until")))
    missing = F.col("depdate").isNull() & (F.col("admitted_until") < as_of_day)
    status = F.when(late, "late_departure").when(missing, "no_departure")
    days = F.when(late, F.datediff("departure_date", "admitted_until")) \
        .when(missing, F.datediff(as_of_day, F.col("admitted_until")))
    out = framed.where(F.col("admitted_until").isNotNull()).select(
        "cicid", "i94port", "visatype", "admitted_until", "departure_date",
        days.cast("int").alias("days_over"), status.alias("status"))
    return out.where(F.col("status").isNotNull())


def daily_arrivals_rolling(current: DataFrame, days: int = 7) -> DataFrame:
    """Arrivals per port and day, with the total over that day and the six before.

    The window ranges over day numbers, so days without arrivals count zero.
    """
    counts = (current.where(F.col("i94port").isNotNull() & F.col("arrdate").isNotNull())
              .groupBy("i94port", "arrdate").agg(_count()))
    trailing = Window.partitionBy("i94port").orderBy("arrdate").rangeBetween(-(days - 1), 0)
    return counts.select("i94port", sas_date(F.col("arrdate")).alias("arrival_date"),
                         "arrivals",
                         F.sum("arrivals").over(trailing).cast("bigint").alias("rolling_7day"))


def arrivals_cube(current: DataFrame) -> DataFrame:
    """Arrivals over every subset of (arrival month, visa category, mode).

    ``level`` is 4 when the month is rolled up, plus 2 for the visa category,
    plus 1 for the mode; rolled-up columns are null.
    """
    month = F.date_format(_arrival_date(), "yyyy-MM").alias("arrival_month")
    framed = current.select(month, "i94visa", "i94mode")
    counts = framed.groupBy("arrival_month", "i94visa", "i94mode").agg(_count())
    cubed = counts.cube("arrival_month", "i94visa", "i94mode").agg(
        F.grouping_id().cast("int").alias("level"), F.sum("arrivals").alias("arrivals"))
    return cubed.select("level", "arrival_month", "i94visa", "i94mode", "arrivals")


def age_band(age: Column) -> Column:
    """Ten-year band of an age: 0-9 .. 80-89, 90+, unknown for null or negative."""
    low = (F.floor(age / 10) * 10).cast("int")
    return (F.when(age.isNull() | (age < 0), "unknown")
            .when(age >= 90, "90+")
            .otherwise(F.concat(low.cast("string"), F.lit("-"), (low + 9).cast("string"))))


def age_band_by_residence(current: DataFrame) -> DataFrame:
    """Arrivals per residence country, ten-year age band and gender."""
    return current.groupBy("i94res", age_band(F.col("i94bir")).alias("age_band"),
                           "gender").agg(_count())


def late_arrival_report(staged: DataFrame) -> DataFrame:
    """Per extract month: rows, rows arriving before the month, how late, rows after."""
    framed = staged.where(F.col("i94yr").isNotNull() & F.col("i94mon").between(1, 12))
    start = F.try_to_date(F.format_string("%04d-%02d-01", F.col("i94yr"), F.col("i94mon")),
                          "yyyy-MM-dd")
    framed = framed.select("i94yr", "i94mon", start.alias("__start"),
                           sas_date(F.col("arrdate")).alias("__arrived"))
    late = F.col("__arrived") < F.col("__start")
    future = F.col("__arrived") > F.last_day("__start")
    return framed.groupBy("i94yr", "i94mon").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_if(late).cast("bigint").alias("late_rows"),
        F.max(F.when(late, F.datediff("__start", "__arrived"))).cast("int")
        .alias("max_days_late"),
        F.count_if(future).cast("bigint").alias("future_rows"))


def cicid_versions(staged: DataFrame) -> DataFrame:
    """Arrival ids held by two or more distinct staged rows, with their span."""
    grouped = staged.where(F.col("cicid").isNotNull()).groupBy("cicid").agg(
        F.count(F.lit(1)).cast("bigint").alias("versions"),
        F.array_sort(F.collect_set("i94mon")).alias("months"),
        F.min("dtadfile").alias("first_dtadfile"),
        F.max("dtadfile").alias("last_dtadfile"),
        F.count("depdate").cast("bigint").alias("with_departure"))
    return grouped.where(F.col("versions") >= 2)


def arrivals_by_port_state_flow(current: DataFrame) -> DataFrame:
    """Arrivals per port of admission and destination state, with each state's
    share of the port's arrivals: which ports feed which states."""
    counts = current.where(F.col("i94port").isNotNull()).groupBy("i94port", "i94addr").agg(
        _count())
    return counts.select("i94port", "i94addr", "arrivals", share_within(counts, "i94port"))


def visa_overstay_rate(current: DataFrame, as_of: dt.date | str = "2017-01-01") -> DataFrame:
    """Per class of admission: arrivals with an admitted-until date, how many
    overstayed (as in :func:`overstay_report`) and the overstay rate."""
    until = F.try_to_date(F.col("dtaddto"), "MMddyyyy")
    dated = current.select("visatype", until.alias("__until"),
                           sas_date(F.col("depdate")).alias("__left"), "depdate") \
        .where(F.col("__until").isNotNull())
    late = F.col("depdate").isNotNull() & (F.col("__left") > F.col("__until"))
    missing = F.col("depdate").isNull() & (F.col("__until") < F.lit(str(as_of)).cast("date"))
    out = dated.groupBy("visatype").agg(
        F.count(F.lit(1)).cast("bigint").alias("dated_arrivals"),
        F.count_if(late).cast("bigint").alias("late_departures"),
        F.count_if(missing).cast("bigint").alias("no_departures"))
    rate = (F.col("late_departures") + F.col("no_departures")) / F.col("dated_arrivals")
    return out.withColumn("overstay_rate", rate)


def _current(spark: SparkSession, source_dir: str) -> DataFrame:
    return current_arrivals(stage_arrivals(read_raw(spark, source_dir, "arrivals")))


def _staged(spark: SparkSession, source_dir: str) -> DataFrame:
    return stage_arrivals(read_raw(spark, source_dir, "arrivals"))


def arrivals_by_port_month_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return arrivals_by_port_month(_current(spark, source_dir))


def arrivals_by_residence_month_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return arrivals_by_residence_month(_current(spark, source_dir))


def top_ports_by_month_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return top_ports_by_month(_current(spark, source_dir))


def visa_mix_by_state_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return visa_mix_by_state(_current(spark, source_dir))


def airline_share_by_port_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return airline_share_by_port(_current(spark, source_dir))


def mode_mix_by_port_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return mode_mix_by_port(_current(spark, source_dir))


def stay_length_stats_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return stay_length_stats(_current(spark, source_dir))


def overstay_report_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return overstay_report(_current(spark, source_dir))


def daily_arrivals_rolling_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return daily_arrivals_rolling(_current(spark, source_dir))


def arrivals_cube_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return arrivals_cube(_current(spark, source_dir))


def age_band_by_residence_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return age_band_by_residence(_current(spark, source_dir))


def late_arrival_report_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return late_arrival_report(_staged(spark, source_dir))


def arrivals_by_port_state_flow_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return arrivals_by_port_state_flow(_current(spark, source_dir))


def visa_overstay_rate_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return visa_overstay_rate(_current(spark, source_dir))


def cicid_versions_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return cicid_versions(_staged(spark, source_dir))


# Reference SQL (DuckDB) over the raw tables.

ARRIVALS_BY_PORT_MONTH_SQL = with_staging("""
SELECT i94port, CAST(year(DATE '1960-01-01' + arrdate) AS INTEGER) AS year,
       CAST(month(DATE '1960-01-01' + arrdate) AS INTEGER) AS month,
       CAST(count(*) AS BIGINT) AS arrivals
FROM current_arrivals GROUP BY ALL
""")

ARRIVALS_BY_RESIDENCE_MONTH_SQL = with_staging("""
SELECT i94res, CAST(year(DATE '1960-01-01' + arrdate) AS INTEGER) AS year,
       CAST(month(DATE '1960-01-01' + arrdate) AS INTEGER) AS month,
       CAST(count(*) AS BIGINT) AS arrivals
FROM current_arrivals GROUP BY ALL
""")

TOP_PORTS_BY_MONTH_SQL = with_staging("""
SELECT year, month, CAST(rank AS INTEGER) AS rank, i94port, arrivals FROM (
  SELECT *, row_number() OVER (PARTITION BY year, month
                               ORDER BY arrivals DESC, i94port) AS rank
  FROM (SELECT CAST(year(DATE '1960-01-01' + arrdate) AS INTEGER) AS year,
               CAST(month(DATE '1960-01-01' + arrdate) AS INTEGER) AS month,
               i94port, CAST(count(*) AS BIGINT) AS arrivals
        FROM current_arrivals WHERE i94port IS NOT NULL AND arrdate IS NOT NULL
        GROUP BY ALL) c) r
WHERE rank <= 10
""")

VISA_MIX_BY_STATE_SQL = with_staging("""
SELECT i94addr, visatype, arrivals,
       arrivals / sum(arrivals) OVER (PARTITION BY i94addr) AS share
FROM (SELECT i94addr, visatype, CAST(count(*) AS BIGINT) AS arrivals
      FROM current_arrivals GROUP BY ALL) c
""")

AIRLINE_SHARE_BY_PORT_SQL = with_staging("""
SELECT i94port, airline, arrivals,
       arrivals / sum(arrivals) OVER (PARTITION BY i94port) AS share
FROM (SELECT i94port, airline, CAST(count(*) AS BIGINT) AS arrivals
      FROM current_arrivals WHERE i94port IS NOT NULL GROUP BY ALL) c
""")

MODE_MIX_BY_PORT_SQL = with_staging("""
SELECT i94port, i94mode, arrivals,
       arrivals / sum(arrivals) OVER (PARTITION BY i94port) AS share
FROM (SELECT i94port, i94mode, CAST(count(*) AS BIGINT) AS arrivals
      FROM current_arrivals WHERE i94port IS NOT NULL GROUP BY ALL) c
""")

STAY_LENGTH_STATS_SQL = with_staging("""
SELECT i94visa, CAST(count(*) AS BIGINT) AS stays, avg(stay) AS mean_days,
       CAST(min(stay) AS INTEGER) AS min_days, CAST(max(stay) AS INTEGER) AS max_days,
       CAST(quantile_disc(stay, 0.5) AS INTEGER) AS median_days
FROM (SELECT i94visa, depdate - arrdate AS stay FROM current_arrivals
      WHERE arrdate IS NOT NULL AND depdate IS NOT NULL AND depdate >= arrdate) s
GROUP BY i94visa
""")

OVERSTAY_REPORT_SQL = with_staging("""
SELECT cicid, i94port, visatype, admitted_until, departure_date,
       CAST(CASE WHEN status = 'late_departure' THEN departure_date - admitted_until
                 ELSE DATE '2017-01-01' - admitted_until END AS INTEGER) AS days_over,
       status
FROM (SELECT *, CASE WHEN depdate IS NOT NULL AND departure_date > admitted_until
                     THEN 'late_departure'
                     WHEN depdate IS NULL AND admitted_until < DATE '2017-01-01'
                     THEN 'no_departure' END AS status
      FROM (SELECT cicid, i94port, visatype, depdate,
                   CAST(try_strptime(dtaddto, '%m%d%Y') AS DATE) AS admitted_until,
                   DATE '1960-01-01' + depdate AS departure_date
            FROM current_arrivals) f
      WHERE admitted_until IS NOT NULL) s
WHERE status IS NOT NULL
""")

DAILY_ARRIVALS_ROLLING_SQL = with_staging("""
SELECT i94port, DATE '1960-01-01' + arrdate AS arrival_date, arrivals,
       CAST(sum(arrivals) OVER (PARTITION BY i94port ORDER BY arrdate
                                RANGE BETWEEN 6 PRECEDING AND CURRENT ROW) AS BIGINT)
         AS rolling_7day
FROM (SELECT i94port, arrdate, CAST(count(*) AS BIGINT) AS arrivals FROM current_arrivals
      WHERE i94port IS NOT NULL AND arrdate IS NOT NULL GROUP BY ALL) c
""")

ARRIVALS_CUBE_SQL = with_staging("""
SELECT CAST(grouping(arrival_month, i94visa, i94mode) AS INTEGER) AS level,
       arrival_month, i94visa, i94mode, CAST(count(*) AS BIGINT) AS arrivals
FROM (SELECT strftime(DATE '1960-01-01' + arrdate, '%Y-%m') AS arrival_month,
             i94visa, i94mode FROM current_arrivals) c
GROUP BY CUBE (arrival_month, i94visa, i94mode)
""")

AGE_BAND_BY_RESIDENCE_SQL = with_staging("""
SELECT i94res,
       CASE WHEN i94bir IS NULL OR i94bir < 0 THEN 'unknown'
            WHEN i94bir >= 90 THEN '90+'
            ELSE CAST(i94bir // 10 * 10 AS VARCHAR) || '-' ||
                 CAST(i94bir // 10 * 10 + 9 AS VARCHAR) END AS age_band,
       gender, CAST(count(*) AS BIGINT) AS arrivals
FROM current_arrivals GROUP BY ALL
""")

LATE_ARRIVAL_REPORT_SQL = with_staging("""
SELECT i94yr, i94mon, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE arrived < start) AS BIGINT) AS late_rows,
       CAST(max(CASE WHEN arrived < start THEN start - arrived END) AS INTEGER)
         AS max_days_late,
       CAST(count(*) FILTER (WHERE arrived > last_day(start)) AS BIGINT) AS future_rows
FROM (SELECT i94yr, i94mon, make_date(i94yr, i94mon, 1) AS start,
             DATE '1960-01-01' + arrdate AS arrived
      FROM staged_arrivals
      WHERE i94yr IS NOT NULL AND i94mon BETWEEN 1 AND 12) s
GROUP BY i94yr, i94mon
""")

CICID_VERSIONS_SQL = with_staging("""
SELECT cicid, CAST(count(*) AS BIGINT) AS versions,
       list_sort(list_distinct(list(i94mon) FILTER (WHERE i94mon IS NOT NULL))) AS months,
       min(dtadfile) AS first_dtadfile, max(dtadfile) AS last_dtadfile,
       CAST(count(depdate) AS BIGINT) AS with_departure
FROM staged_arrivals WHERE cicid IS NOT NULL
GROUP BY cicid HAVING count(*) >= 2
""")

ARRIVALS_BY_PORT_STATE_FLOW_SQL = with_staging("""
SELECT i94port, i94addr, arrivals,
       arrivals / sum(arrivals) OVER (PARTITION BY i94port) AS share
FROM (SELECT i94port, i94addr, CAST(count(*) AS BIGINT) AS arrivals
      FROM current_arrivals WHERE i94port IS NOT NULL GROUP BY ALL) c
""")

VISA_OVERSTAY_RATE_SQL = with_staging("""
SELECT visatype, dated_arrivals, late_departures, no_departures,
       (late_departures + no_departures) / dated_arrivals AS overstay_rate
FROM (SELECT visatype, CAST(count(*) AS BIGINT) AS dated_arrivals,
             CAST(count(*) FILTER (WHERE depdate IS NOT NULL
                                   AND DATE '1960-01-01' + depdate > u) AS BIGINT)
               AS late_departures,
             CAST(count(*) FILTER (WHERE depdate IS NULL AND u < DATE '2017-01-01') AS BIGINT)
               AS no_departures
      FROM (SELECT visatype, depdate, CAST(try_strptime(dtaddto, '%m%d%Y') AS DATE) AS u
            FROM current_arrivals) d
      WHERE u IS NOT NULL GROUP BY visatype) g
""")
