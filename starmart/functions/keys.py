"""Stable surrogate keys derived from natural keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def encode_key(*columns: str | Column) -> Column:
    """Unambiguous text for a tuple: ``<length>:<text>`` per part, ``N`` for null.

    Parts are joined by commas.  The length prefix keeps ``('a', null)``,
    ``(null, 'a')`` and ``('a', 'N')`` apart.
    """
    parts = []
    for column in columns:
        c = F.col(column) if isinstance(column, str) else column
        text = c.cast("string")
        parts.append(F.coalesce(F.concat(F.length(text).cast("string"),
                                          F.lit(":"), text), F.lit("N")))
    return F.concat_ws(",", *parts)


def surrogate_key(*columns: str | Column) -> Column:
    """A 60-bit id from the MD5 of the encoded natural key.

    The same tuple gives the same id in every run and on every partitioning,
    so ids survive rebuilds and incremental loads.
    """
    digest = F.md5(encode_key(*columns))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")


def surrogate_key_sql(*columns: str) -> str:
    """The same id as :func:`surrogate_key`, as DuckDB SQL text."""
    parts = [f"coalesce(CAST(length(CAST({c} AS VARCHAR)) AS VARCHAR) || ':' || "
             f"CAST({c} AS VARCHAR), 'N')" for c in columns]
    encoded = f"concat_ws(',', {', '.join(parts)})"
    return f"CAST(('0x' || substr(md5({encoded}), 1, 15)) AS BIGINT)"
