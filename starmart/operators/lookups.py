"""Lookup joins that broadcast a dimension only after checking its size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest dimension, in rows, that a lookup broadcasts to every executor.
BROADCAST_ROW_LIMIT = 1_000_000


def has_at_most(df: DataFrame, rows: int) -> bool:
    """True when ``df`` holds at most ``rows`` rows (stops reading early)."""
    return df.limit(rows + 1).count() <= rows


def sized_broadcast(df: DataFrame, row_limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``df`` marked for broadcast when it is proven small, else unchanged.

    Beyond the limit the join falls back to a shuffle join, where adaptive
    execution still splits skewed partitions.
    """
    return F.broadcast(df) if has_at_most(df, row_limit) else df


def lookup(fact: DataFrame, dim: DataFrame, condition: Column,
           row_limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Left join ``fact`` to ``dim``: facts without a member keep null columns."""
    return fact.join(sized_broadcast(dim, row_limit), condition, "left")


def null_safe_match(pairs: list[tuple[str, str]]) -> Column:
    """Conjunction of ``left <=> right`` over column-name pairs."""
    condition = None
    for left, right in pairs:
        term = F.col(left).eqNullSafe(F.col(right))
        condition = term if condition is None else condition & term
    return condition
