"""Stored tables: Parquet writes that replace a table, and reads back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

from starmart.session import table_path

PENDING_SCHEMA = "name string, column string"


def write_table(df: DataFrame, root: str, name: str,
                partition_by: tuple[str, ...] = (),
                replace_partitions: bool = False) -> str:
    """Store ``df`` as table ``name`` below ``root``, replacing it.

    With ``replace_partitions`` only the partitions present in ``df`` are
    replaced (dynamic partition overwrite); the others stay untouched.
    """
    path = table_path(root, name)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if replace_partitions:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)
    return path


def append_table(df: DataFrame, root: str, name: str) -> str:
    """Append the rows of ``df`` to table ``name`` below ``root``."""
    path = table_path(root, name)
    df.write.mode("append").parquet(path)
    return path


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored below ``root``."""
    return spark.read.parquet(table_path(root, name))


def stored_or_none(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """Table ``name`` stored below ``root``, or None if there is none or it has no files."""
    try:
        return read_table(spark, root, name)
    except AnalysisException as error:
        if error.getCondition() not in {"PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"}:
            raise
        return None


def replace_together(spark: SparkSession, root: str, job: str,
                     tables: dict[str, tuple[DataFrame, str]]) -> None:
    """Replace partitions of several tables below ``root`` so that none is left behind.

    ``tables`` gives for each name the new rows and the column to partition by; only the
    partitions in the new rows are replaced.  All of them are first stored beside the
    tables, and ``<job>_pending`` then lists what is to be replaced.  If a run stops after
    that, ``finish_replacing`` ends it; if it stops before, nothing has changed.
    """
    for name, (rows, column) in tables.items():
        write_table(rows.repartition(column), root, f"{name}_next", partition_by=(column,))
    listed = [(name, column) for name, (_, column) in tables.items()]
    write_table(spark.createDataFrame(listed, PENDING_SCHEMA), root, f"{job}_pending")
    finish_replacing(spark, root, job)


def finish_replacing(spark: SparkSession, root: str, job: str) -> None:
    """Carry out a replacement that was stored in full but not finished."""
    pending = stored_or_none(spark, root, f"{job}_pending")
    rows = pending.collect() if pending is not None else []
    for name, column in rows:
        found = stored_or_none(spark, root, f"{name}_next")
        if found is not None:
            write_table(found.repartition(column), root, name, partition_by=(column,),
                        replace_partitions=True)
    if rows:
        write_table(spark.createDataFrame([], PENDING_SCHEMA), root, f"{job}_pending")
