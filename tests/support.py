"""Comparison of Spark results with reference SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("arrivals", "city_temperatures", "city_demographics", "airport_codes",
          "residence_countries", "label_lines")


def duckdb_rows(source_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` with the raw tables of ``source_dir`` registered as views."""
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(source_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return columns, cur.fetchall()


def _norm(value, places: int):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, places)
    if isinstance(value, dt.datetime):
        return value.date().isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, places) for v in value)
    if hasattr(value, "__int__") and not isinstance(value, (bool, str)):
        return int(value)
    return value


def _key(row):
    return tuple((v is None, str(v)) for v in row)


def normalized(rows, places: int = 9) -> list[tuple]:
    return sorted((tuple(_norm(v, places) for v in r) for r in rows), key=_key)


def assert_matches_sql(df, source_dir: str, sql: str, places: int = 9,
                       ordered: bool = False) -> None:
    """Assert that DataFrame ``df`` holds exactly the rows of ``sql``."""
    columns, expected = duckdb_rows(source_dir, sql)
    assert df.columns == columns, (df.columns, columns)
    got = [tuple(r) for r in df.collect()]
    if ordered:
        got_n = [tuple(_norm(v, places) for v in r) for r in got]
        exp_n = [tuple(_norm(v, places) for v in r) for r in expected]
    else:
        got_n, exp_n = normalized(got, places), normalized(expected, places)
    assert len(got_n) == len(exp_n), (len(got_n), len(exp_n))
    for g, e in zip(got_n, exp_n):
        assert g == e, (g, e)


def with_star_free(select: str) -> str:
    """``select`` over the raw tables with the staged and current arrivals as CTEs."""
    from starmart.plans.staging import with_staging
    return with_staging(select)
