"""Streaming jobs over arrival extract files.

Each job reads extract files (Parquet, with the declared raw schema) from a
landing path as a stream, stages every row as the batch staging does, and
keeps its result in storage below ``root`` with its progress in
``root/_checkpoint``.  Every job runs with ``availableNow``: it processes
what has landed, in file order, and stops; run it again after more files
land, or after a failure, and it resumes from the checkpoint.

Exactly-once results come from the sinks: the file sink commits files
through its own log, the port counts are rewritten whole from the
aggregation state each batch, and rows that a replay adds to the current
arrivals once more change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import sas_date
from starmart.operators.cleaning import conform, drop_empty_rows
from starmart.plans.refresh import add_rows, read_current
from starmart.plans.staging import STAGED_ARRIVALS_SCHEMA, current_arrivals
from starmart.session import run_dir, table_path
from starmart.sources.raw import raw_schema

ROCKSDB_PROVIDER = \
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
# Extract files that are read together in a batch.  Every batch has a cost of its own, so
# their number must follow the bytes that have landed and not the number of files.
BATCH_BYTES = 1 << 30
COUNT_STATE_ROWS = "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"
DEFAULT_PROVIDER_PREFIX = "org.apache.spark.sql.execution.streaming.state.HDFSBacked"


def _use_disk_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB unless the session chose a provider.

    Duplicate detection without a time limit keeps one key per distinct row;
    RocksDB holds that on local disk with checkpointed snapshots instead of
    executor memory.  Unless the session asks for it, the store does not count its
    keys, which would cost one more read for each key written.
    """
    if spark.conf.get(COUNT_STATE_ROWS, None) is None:
        spark.conf.set(COUNT_STATE_ROWS, "false")
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if current is None or current.startswith(DEFAULT_PROVIDER_PREFIX):
        spark.conf.set(key, ROCKSDB_PROVIDER)


def staged_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """Raw extract rows read as a stream, typed and cleaned like batch staging.

    A batch takes files of ``BATCH_BYTES`` together, or ``files_per_batch`` if that is given.
    """
    limit = ("maxFilesPerTrigger", files_per_batch) if files_per_batch else (
        "maxBytesPerTrigger", BATCH_BYTES)
    raw = spark.readStream.schema(raw_schema("arrivals")).option(*limit).parquet(landing)
    return drop_empty_rows(conform(raw, STAGED_ARRIVALS_SCHEMA))


def _run(writer, checkpoint: str, target: str | None = None) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    handle = query.start(target) if target else query.start()
    handle.awaitTermination()


def drop_repeated_rows(rows: DataFrame) -> DataFrame:
    """The rows of a stream without exact repeats, however far apart these come.

    State holds a row's cicid and two 64-bit hashes of all its columns instead of the
    row, so it stays small.  The hashes skip nulls, so they also cover which columns are null.
    """
    nulls = [F.col(name).isNull() for name in rows.columns]
    hashes = {f"__hash{seed}": F.xxhash64(F.lit(seed), *rows.columns, *nulls) for seed in (1, 2)}
    return rows.withColumns(hashes).dropDuplicates(["cicid", *hashes]).drop(*hashes)


def stream_arrivals_ingest(spark: SparkSession, landing: str, root: str,
                           files_per_batch: int | None = None) -> DataFrame:
    """Append staged rows to ``root/staged_arrivals`` unless an equal row was seen.

    Duplicates are dropped across the whole stream with no time limit.  Returns the
    stored table.
    """
    _use_disk_state(spark)
    rows = drop_repeated_rows(staged_stream(spark, landing, files_per_batch))
    target = table_path(root, "staged_arrivals")
    _run(rows.writeStream.format("parquet").outputMode("append"),
         table_path(root, "_checkpoint/ingest"), target)
    return spark.read.parquet(target)


def stream_port_daily_counts(spark: SparkSession, landing: str, root: str,
                             files_per_batch: int | None = None) -> DataFrame:
    """Distinct cicids per port and arrival day, kept current as rows stream in.

    No row is dropped for lateness.  Repeated rows and re-issued versions of a
    cicid count once per port and day.  The counts table (one row per port
    and day, bounded by the calendar) is rewritten from the aggregation state
    after each batch, so a replayed batch rewrites the same table.
    """
    _use_disk_state(spark)
    rows = (staged_stream(spark, landing, files_per_batch)
            .where(F.col("cicid").isNotNull() & F.col("i94port").isNotNull()
                   & F.col("arrdate").isNotNull())
            .select("cicid", "i94port", "arrdate")
            .dropDuplicates(["cicid", "i94port", "arrdate"]))
    counts = rows.groupBy("i94port", "arrdate").agg(F.count(F.lit(1)).alias("arrivals"))
    target = table_path(root, "port_daily_counts")

    def store(batch: DataFrame, batch_id: int) -> None:
        out = batch.select("i94port", sas_date(F.col("arrdate")).alias("arrival_date"),
                           F.col("arrivals").cast("bigint"))
        out.write.mode("overwrite").parquet(target)

    _run(counts.writeStream.outputMode("complete").foreachBatch(store),
         table_path(root, "_checkpoint/port_daily_counts"))
    return spark.read.parquet(target)


def stream_current_arrivals(spark: SparkSession, landing: str, root: str,
                            files_per_batch: int | None = None) -> DataFrame:
    """Maintain the newest version of each arrival as extract rows stream in.

    Each batch is added to the table ``root/current``, which is merged to one row per
    cicid when it is read.  The newest-version choice is a maximum, so an older version
    arriving late changes nothing, and a batch that is replayed after a stop
    gives the same table.  Returns the current table.
    """
    rows = staged_stream(spark, landing, files_per_batch)

    def store(batch: DataFrame, batch_id: int) -> None:
        add_rows(batch, root, "current")

    _run(rows.writeStream.foreachBatch(store), table_path(root, "_checkpoint/current"))
    return read_current(spark, root, rows.columns)


def _landing(source_dir: str) -> str:
    """Extract files of a source folder: every ``arrivals*.parquet`` in it."""
    return table_path(source_dir, "arrivals*.parquet")


def arrivals_stream_ingest_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return stream_arrivals_ingest(spark, _landing(source_dir), run_dir(spark, "stream-ingest"))


def stream_port_daily_counts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return stream_port_daily_counts(spark, _landing(source_dir), run_dir(spark, "stream-counts"))


def stream_current_arrivals_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return stream_current_arrivals(spark, _landing(source_dir), run_dir(spark, "stream-current"))


# Reference SQL (DuckDB): the final tables equal these batch results.
STREAM_PORT_DAILY_COUNTS_SQL = """
WITH staged AS (
  SELECT DISTINCT cicid, i94port, TRY_CAST(trunc(arrdate) AS INTEGER) AS arrdate FROM arrivals)
SELECT i94port, DATE '1960-01-01' + arrdate AS arrival_date, CAST(count(*) AS BIGINT) AS arrivals
FROM staged WHERE cicid IS NOT NULL AND i94port IS NOT NULL AND arrdate IS NOT NULL
GROUP BY ALL
"""
