"""Missing values, truncating casts and the unsigned-decimal test."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType, StringType

# ASCII digits with at most one point among them, over the whole text.
DIGITS_AND_POINT = r"\A[0-9]*[.]?[0-9]*\z"


def _is_fractional(data_type: DataType) -> bool:
    return isinstance(data_type, (DoubleType, FloatType))


def is_missing(column: str | Column, data_type: DataType) -> Column:
    """True when the value is missing: null, or NaN in a floating column."""
    c = F.col(column) if isinstance(column, str) else column
    if _is_fractional(data_type):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def nan_to_null(column: str | Column, data_type: DataType) -> Column:
    """The value with NaN turned into null (floating columns only)."""
    c = F.col(column) if isinstance(column, str) else column
    if _is_fractional(data_type):
        return F.when(~F.isnan(c), c)
    return c


def truncate_to(column: str | Column, target: str) -> Column:
    """Cast toward zero; NaN, infinities and out-of-range values become null."""
    c = F.col(column) if isinstance(column, str) else column
    return c.try_cast(target)


def unsigned_decimal_failure(column: str | Column, data_type: DataType) -> Column:
    """True for a non-missing value that is not an unsigned decimal number.

    Text needs at least one digit and at most one point, and nothing else: 12,
    12., .5 and 1.5 pass; signs, spaces and line breaks fail.  Numbers are tested by
    value and fail when negative or infinite.  Missing values give null.
    """
    c = F.col(column) if isinstance(column, str) else column
    if isinstance(data_type, StringType):
        return F.when(c.isNotNull(), ~(c.rlike(DIGITS_AND_POINT) & c.rlike("[0-9]")))
    if _is_fractional(data_type):
        return F.when(c.isNotNull() & ~F.isnan(c),
                      (c < 0) | (c == float("inf")))
    return F.when(c.isNotNull(), c < 0)
