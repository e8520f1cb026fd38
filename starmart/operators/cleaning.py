"""Cleaning operators that work on any table."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructType

from starmart.functions.columns import is_missing, nan_to_null


def conform(df: DataFrame, schema: StructType | str) -> DataFrame:
    """Bind columns by name to ``schema`` and cast them.

    Numbers are cast with ``try_cast`` (toward zero for integers), so NaN,
    infinities and out-of-range values become null; NaN also becomes null in
    floating targets.  Text is kept as it is.
    """
    target = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    source_types = {f.name: f.dataType for f in df.schema.fields}
    columns = []
    for field in target.fields:
        source = source_types[field.name]
        value = F.col(field.name)
        if source == field.dataType:
            value = nan_to_null(value, source)
        elif isinstance(field.dataType, (FloatType, DoubleType)):
            value = nan_to_null(value, source).try_cast(field.dataType)
        else:
            # try_cast already turns NaN and infinities into null for integers.
            value = value.try_cast(field.dataType)
        columns.append(value.alias(field.name))
    return df.select(*columns)


def drop_empty_rows(df: DataFrame) -> DataFrame:
    """Drop rows that are missing (null or NaN) in every column."""
    return df.dropna(how="all")


def dedup_rows(df: DataFrame) -> DataFrame:
    """Whole-row distinct; null equals null and NaN equals NaN.

    The aggregate behind ``distinct`` runs a partial aggregation before its
    shuffle, so heavily repeated rows collapse on the map side.
    """
    return df.distinct()


def dedup_wide_rows(df: DataFrame) -> DataFrame:
    """The rows of :func:`dedup_rows`, for long and wide tables in which few rows repeat.

    A partial aggregation would keep nearly every row of a task in memory, and spill, without
    collapsing much.  So the rows are shuffled as they are and only then compared, one
    shuffle partition at a time.
    """
    return df.repartition(*df.columns).distinct()


def missing_counts(df: DataFrame) -> tuple[int, dict[str, int]]:
    """Row count and per-column missing counts in one aggregate."""
    aggs = [F.count(F.lit(1)).alias("__rows")]
    aggs += [F.count_if(is_missing(f.name, f.dataType)).alias(f"__m{i}")
             for i, f in enumerate(df.schema.fields)]
    row = df.agg(*aggs).first()
    return row["__rows"], {f.name: row[f"__m{i}"] for i, f in enumerate(df.schema.fields)}


def drop_sparse_columns(df: DataFrame, threshold_pct: float = 90.0,
                        keep: Iterable[str] = ()) -> DataFrame:
    """Drop every column missing in at least ``threshold_pct`` percent of rows.

    The output schema depends on the data, so this runs one aggregate.  An
    empty table keeps all its columns; columns in ``keep`` always stay.
    """
    rows, missing = missing_counts(df)
    protected = set(keep)
    if rows == 0:
        return df
    dropped = [c for c, m in missing.items()
               if c not in protected and 100 * m >= threshold_pct * rows]
    return df.drop(*dropped)


def dedup_by_key(df: DataFrame, keys: Sequence[str],
                 order: Sequence[str] | None = None) -> DataFrame:
    """Keep one row per key: the smallest by ``order`` (nulls first).

    ``order`` defaults to the remaining columns in table order.  The choice is
    a ``min`` over a struct, so it is deterministic under any partitioning and
    combines partially before the shuffle even when one key is very common.
    """
    rest = [c for c in df.columns if c not in keys]
    order = list(order) if order is not None else rest
    tail = [c for c in rest if c not in order]
    picked = F.min(F.struct(*[F.col(c) for c in order + tail])).alias("__row")
    out = df.groupBy(*keys).agg(picked)
    return out.select(*[F.col(k) for k in keys],
                      *[F.col(f"__row.{c}").alias(c) for c in rest]).select(*df.columns)
