"""SAS day numbers and calendar parts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

SAS_EPOCH = dt.date(1960, 1, 1)
# Day numbers of 0001-01-01 and 9999-12-31 counted from the SAS epoch.
FIRST_DAY = (dt.date(1, 1, 1) - SAS_EPOCH).days
LAST_DAY = (dt.date(9999, 12, 31) - SAS_EPOCH).days


def sas_date(days: str | Column) -> Column:
    """Date that lies ``days`` after 1960-01-01; null outside years 1-9999."""
    d = F.col(days) if isinstance(days, str) else days
    return F.when(d.between(FIRST_DAY, LAST_DAY),
                  F.date_add(F.lit(SAS_EPOCH), d.cast("int")))


def calendar_parts(date: str | Column) -> dict[str, Column]:
    """Day, month, year, ISO week and weekday (1 Sunday .. 7 Saturday)."""
    d = F.col(date) if isinstance(date, str) else date
    return {
        "day": F.dayofmonth(d),
        "month": F.month(d),
        "year": F.year(d),
        "week": F.weekofyear(d),
        "weekday": F.dayofweek(d),
    }
