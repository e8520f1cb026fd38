"""Alerts for visitors who stay past the day they were admitted until.

A record says itself when its visitor will be overdue: the day after the admitted-until
day.  So each record sets its alert when it comes in, for a day that may lie ahead, and the
alert is raised once the records have reached that day.  A later record that settles the
case ends the alert, or withdraws one that was not yet due.  Records may come in any order,
however late, since the days of a visitor's record are worked out again from what is stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.plans.refresh import add_rows, merge_added
from starmart.plans.staging import record_keys, version_order, with_staging
from starmart.session import run_dir, table_path
from starmart.sources.tables import read_table
from starmart.streaming.ingest import _landing, _run, staged_stream

ALERT_COLUMNS = ["cicid", "raised_on", "ended_on", "admitted_until", "i94port", "visatype"]


def overdue_records(rows: DataFrame) -> DataFrame:
    """The newest row of each cicid and filing day, with the alert that begins with it.

    Adds ``filed`` (``dtadfile`` as a date), ``admitted_until``, ``raised_on`` and ``ended_on``.
    A row begins an alert if it makes its visitor overdue, now or later, before the next
    row comes in and no alert is already running.  ``ended_on`` is null while none of the
    known rows ends the alert.  Rows without a cicid or a readable day are left out.
    """
    keys = record_keys(rows)
    names = [name for name in rows.columns if name not in keys]
    filed = F.try_to_date(F.col("dtadfile"), "yyyyMMdd")
    newest = (rows.where(F.col("cicid").isNotNull() & filed.isNotNull())
              .groupBy(*keys, filed.alias("filed")).agg(F.max(version_order(rows)).alias("v"))
              .select(*keys, "filed", *[F.col(f"v.{name}").alias(name) for name in names]))
    by_day = Window.partitionBy(*keys).orderBy("filed")
    dated = newest.withColumn("admitted_until", F.try_to_date(F.col("dtaddto"), "MMddyyyy")) \
        .withColumn("next_filed", F.lead("filed").over(by_day))
    overdue_from = F.when(
        F.col("depdate").isNull() & F.col("admitted_until").isNotNull(),
        F.greatest("filed", F.date_add("admitted_until", 1)))
    marked = dated.withColumn("start", F.when(
        F.col("next_filed").isNull() | (overdue_from < F.col("next_filed")), overdue_from))
    # An alert runs on if the row before was overdue to its end and this one is at once.
    runs_on = F.lag(F.col("start").isNotNull(), 1, False).over(by_day) & (
        F.col("start") == F.col("filed"))
    begins = F.col("start").isNotNull() & ~runs_on
    quiet = F.when(F.col("start").isNull() | (F.col("start") > F.col("filed")), F.col("filed"))
    ended = F.min(quiet).over(by_day.rowsBetween(1, Window.unboundedFollowing))
    return marked.withColumn("ended_on", F.when(begins, ended)).withColumn(
        "raised_on", F.when(begins, F.col("start"))).drop("start", "next_filed")


def read_alerts(spark: SparkSession, root: str) -> DataFrame:
    """The alerts raised up to the latest filing day among all records added so far."""
    merge_added(spark, root, "alert_records", overdue_records)
    records = read_table(spark, root, "alert_records")
    today = records.agg(F.max("filed").alias("today"))
    return records.where("raised_on IS NOT NULL").crossJoin(F.broadcast(today)).where(
        "raised_on <= today").select(*ALERT_COLUMNS)


def stream_overstay_alerts(spark: SparkSession, landing: str, root: str,
                           files_per_batch: int | None = None) -> DataFrame:
    """Keep the alerts below ``root`` current as extract rows stream in from ``landing``.

    Each batch is added to the stored records, which are merged to one per cicid and filing
    day when the alerts are read; only the cicid ranges with new rows are touched.  A row
    merged twice changes nothing, so a stop at any point loses and repeats nothing.
    Returns the alerts.
    """
    rows = staged_stream(spark, landing, files_per_batch)

    def store(batch: DataFrame, batch_id: int) -> None:
        add_rows(batch, root, "alert_records")

    _run(rows.writeStream.foreachBatch(store), table_path(root, "_checkpoint/alerts"))
    return read_alerts(spark, root)


def overstay_alerts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Overstay alerts after the whole stream of arrival records."""
    return stream_overstay_alerts(spark, _landing(source_dir), run_dir(spark, "stream-alerts"))


# Reference SQL (DuckDB): every day of every record is looked at, and days that follow one
# another are joined to alerts.
OVERSTAY_ALERTS_SQL = with_staging("""
SELECT cicid, min(day) AS raised_on,
       CASE WHEN max(day) < (SELECT max(filed) FROM versions) THEN max(day) + 1 END AS ended_on,
       arg_min(admitted_until, day) AS admitted_until, arg_min(i94port, day) AS i94port,
       arg_min(visatype, day) AS visatype
FROM (SELECT *, day - CAST(row_number() OVER (PARTITION BY cicid ORDER BY day) AS INTEGER) AS run
      FROM (SELECT *, CAST(unnest(generate_series(greatest(filed, admitted_until + 1),
                     coalesce(next_filed - 1, (SELECT max(filed) FROM versions)),
                     INTERVAL 1 DAY)) AS DATE) AS day
            FROM versions WHERE depdate IS NULL AND admitted_until IS NOT NULL) d) r
GROUP BY cicid, run
""", ("versions", """
  SELECT *, lead(filed) OVER (PARTITION BY cicid ORDER BY filed) AS next_filed,
         CAST(try_strptime(dtaddto, '%m%d%Y') AS DATE) AS admitted_until
  FROM (SELECT *, row_number() OVER (
          PARTITION BY cicid, filed
          ORDER BY i94mon DESC NULLS LAST, depdate DESC NULLS LAST, i94yr DESC NULLS LAST,
                   i94cit DESC NULLS LAST, i94res DESC NULLS LAST, i94port DESC NULLS LAST,
                   arrdate DESC NULLS LAST, i94mode DESC NULLS LAST, i94addr DESC NULLS LAST,
                   i94bir DESC NULLS LAST, i94visa DESC NULLS LAST, "count" DESC NULLS LAST,
                   visapost DESC NULLS LAST, entdepa DESC NULLS LAST, entdepd DESC NULLS LAST,
                   matflag DESC NULLS LAST, biryear DESC NULLS LAST, dtaddto DESC NULLS LAST,
                   gender DESC NULLS LAST, airline DESC NULLS LAST, admnum DESC NULLS LAST,
                   fltno DESC NULLS LAST, visatype DESC NULLS LAST) AS n
        FROM (SELECT *, CAST(try_strptime(dtadfile, '%Y%m%d') AS DATE) AS filed
              FROM staged_arrivals WHERE cicid IS NOT NULL) f WHERE filed IS NOT NULL) v
  WHERE n = 1"""))
