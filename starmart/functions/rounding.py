"""Means rounded half away from zero on exact decimal values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def rounded_mean(column: str | Column, input_scale: int = 8, places: int = 2) -> Column:
    """Mean of the values read as decimals, rounded half away from zero.

    Each double is taken at ``input_scale`` decimal places (its written value
    for short decimals).  The exact sum and the count are divided with a
    remainder, so the mean is rounded once, however many values there are.
    The result is a double; null when no value is present.
    """
    c = F.col(column) if isinstance(column, str) else column
    total = F.sum(c.cast(f"decimal(28,{input_scale})"))
    units = (F.abs(total) * F.lit(10 ** input_scale)).cast("decimal(38,0)")
    count = F.count(c).cast("decimal(18,0)")
    step = 10 ** (input_scale - places)
    doubled = (units * 2 + count * step).cast("decimal(38,0)")
    divisor = (count * 2 * step).cast("decimal(38,0)")
    whole = (doubled - doubled % divisor) / divisor
    return F.signum(total.cast("double")) * whole.cast("double") / float(10 ** places)


def rounded_mean_sql(column: str, input_scale: int = 8, places: int = 2) -> str:
    """The same value as :func:`rounded_mean`, as DuckDB SQL in exact integers."""
    unit = 10 ** input_scale
    step = 10 ** (input_scale - places)
    total = f"sum(CAST(round({column} * {unit}) AS HUGEINT))"
    n = f"count({column})"
    return (f"(CAST(sign({total}) * ((2 * abs({total}) + {n} * {step}) "
            f"// (2 * {n} * {step})) AS DOUBLE) / {10 ** places}.0)")
