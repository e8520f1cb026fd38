"""Delimited text inputs read with a declared schema.

Only empty fields are missing: the text ``NA`` (the continent code of North
America) stays a value.  A quote inside a quoted field is doubled, as usual.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType


def column_name(header: str) -> str:
    """A header as a column name: ``Foreign-born`` becomes ``foreign_born``."""
    return re.sub(r"[^a-z0-9]+", "_", header.lower()).strip("_")


def read_csv(spark: SparkSession, path: str, schema: StructType | str, sep: str = ",",
             multi_line: bool = False) -> DataFrame:
    """Read delimited text files with a header row; empty fields are null.

    Columns are bound by header name, whatever their order, and a header that
    lacks a column of ``schema`` raises ValueError.  All files at ``path`` must have
    the same header; one that differs fails the read.  ``multi_line`` allows line
    breaks in quoted fields; each file is then read by one task.
    """
    declared = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    reader = spark.read.options(header=True, sep=sep, quote='"', escape='"', nullValue="",
                                emptyValue="", multiLine=multi_line)
    headers = {column_name(header): header for header in reader.csv(path).columns}
    missing = [field.name for field in declared if field.name not in headers]
    if missing:
        raise ValueError(f"no column {', '.join(missing)} in the header of {path}")
    types = {field.name: field.dataType for field in declared}
    stored = StructType([StructField(header, types.get(name, StringType()))
                         for name, header in headers.items()])
    rows = reader.schema(stored).option("enforceSchema", False).csv(path)
    return rows.select(*[F.col(f"`{headers[field.name]}`").alias(field.name)
                         for field in declared])


def read_semicolon_csv(spark: SparkSession, path: str, schema: StructType | str,
                       multi_line: bool = False) -> DataFrame:
    """Read semicolon-separated files (city demographics are shipped that way)."""
    return read_csv(spark, path, schema, sep=";", multi_line=multi_line)
