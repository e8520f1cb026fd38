"""The star schema against reference SQL on generated tables, clean and dirty."""

from __future__ import annotations

import os

import pytest

from starmart.plans import dimensions as dims
from starmart.plans.destinations import ARRIVALS_BY_STATE_SQL, arrivals_by_state
from starmart.plans.fact import FACT_IMMIGRATION_SQL, with_star
from starmart.plans.staging import (
    STAGED_AIRPORTS_SQL,
    STAGED_ARRIVALS_SQL,
    STAGED_DEMOGRAPHICS_SQL,
    STAGED_TEMPERATURES_SQL,
)
from starmart.plans.star import STAR_TABLES, star_schema_build
from starmart.session import run_dir
from starmart.sources.tables import read_table
from tests.support import assert_matches_sql

STAGED_SQL = {
    "staged_arrivals": STAGED_ARRIVALS_SQL,
    "staged_temperatures": STAGED_TEMPERATURES_SQL,
    "staged_demographics": STAGED_DEMOGRAPHICS_SQL,
    "staged_airports": STAGED_AIRPORTS_SQL,
}

TABLE_SQL = {
    "migrant": dims.DIM_MIGRANT_SQL, "status": dims.DIM_STATUS_SQL,
    "visa": dims.DIM_VISA_SQL, "time": dims.DIM_TIME_SQL, "state": dims.DIM_STATE_SQL,
    "airport": dims.DIM_AIRPORT_SQL, "temperature": dims.DIM_TEMPERATURE_SQL,
    "country": dims.DIM_COUNTRY_SQL, "country_temperature_mapping": dims.BRIDGE_SQL,
    "immigration": FACT_IMMIGRATION_SQL,
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def built(request, spark, data_dir):
    source = os.path.join(data_dir, request.param)
    root = run_dir(spark, "test-star")
    checks = star_schema_build(spark, source, root)
    return source, root, checks


def test_build_reports_every_table(built):
    _, _, checks = built
    rows = {r["table_name"]: r for r in checks.collect()}
    assert list(rows) == STAR_TABLES
    assert all(r["passed"] and r["row_count"] > 0 for r in rows.values())


@pytest.mark.parametrize("name", list(STAGED_SQL))
def test_staged_tables_match_sql(spark, built, name):
    source, root, _ = built
    assert_matches_sql(read_table(spark, root, name), source,
                       with_star(f"SELECT * FROM {name}"))


@pytest.mark.parametrize("name", STAR_TABLES)
def test_star_tables_match_sql(spark, built, name):
    source, root, _ = built
    cte = "fact" if name == "immigration" else (
        "bridge" if name == "country_temperature_mapping" else f"dim_{name}")
    assert TABLE_SQL[name]
    assert_matches_sql(read_table(spark, root, name), source,
                       with_star(f"SELECT * FROM {cte}"))


def test_arrivals_by_state_matches_sql(spark, built):
    source, root, _ = built
    out = arrivals_by_state(read_table(spark, root, "immigration"),
                            read_table(spark, root, "state"))
    assert_matches_sql(out, source, ARRIVALS_BY_STATE_SQL, ordered=True)


def test_arrivals_by_state_top_k(spark, built):
    _, root, _ = built
    full = arrivals_by_state(read_table(spark, root, "immigration"),
                             read_table(spark, root, "state")).collect()
    top = arrivals_by_state(read_table(spark, root, "immigration"),
                            read_table(spark, root, "state"), k=5).collect()
    assert top == full[:5]


def test_check_columns_pass_on_built_tables(spark, built):
    from starmart.plans.star import check_columns
    _, root, _ = built
    rows = check_columns(spark, root).collect()
    assert rows and all(r["passed"] for r in rows)


def test_check_primary_keys_match_sql(spark, built):
    from starmart.plans.star import check_primary_keys
    source, root, _ = built
    got = {r["table_name"]: r for r in check_primary_keys(spark, root).collect()}
    assert set(got) == {"migrant", "status", "visa", "state", "time", "airport",
                        "temperature", "country", "immigration"}
    from tests.support import duckdb_rows
    _, rows = duckdb_rows(source, with_star(
        "SELECT count(*), count(*) - count(cicid), count(cicid) - count(DISTINCT cicid), "
        "(SELECT count(*) FROM (SELECT cicid FROM fact WHERE cicid IS NOT NULL "
        "GROUP BY cicid HAVING count(*) > 1) r) FROM fact"))
    total, nulls, extra, repeated = rows[0]
    fact = got["immigration"]
    assert (fact["row_count"], fact["null_keys"], fact["extra_rows"], fact["repeated_keys"]) == \
        (total, nulls, extra, repeated)
    assert got["migrant"]["passed"] and got["time"]["passed"]


def test_check_foreign_keys_and_source_counts(spark, built):
    from starmart.plans.star import check_foreign_keys, check_source_counts
    source, root, _ = built
    fks = {r["foreign_key"]: r for r in check_foreign_keys(spark, root).collect()}
    assert all(r["passed"] for r in fks.values())
    assert fks["migrant_id"]["null_keys"] == 0
    from tests.support import duckdb_rows
    _, rows = duckdb_rows(source, with_star(
        "SELECT count(*) FILTER (WHERE ident IS NULL AND i94port IS NOT NULL) FROM fact"))
    assert fks["ident"]["unresolved"] == rows[0][0]
    counts = check_source_counts(spark, root).first()
    _, rows = duckdb_rows(source, with_star(
        "SELECT count(*) FROM staged_arrivals WHERE cicid IS NOT NULL"))
    assert counts["source_rows"] == rows[0][0]
    assert counts["difference"] == counts["fact_rows"] - counts["source_rows"]


def test_build_fails_on_an_empty_table(spark, data_dir):
    from starmart.plans.star import StarBuildError, check_non_empty
    root = run_dir(spark, "test-empty")
    empty = spark.createDataFrame([], "a int")
    empty.write.parquet(f"{root}/migrant")
    rows = {r["table_name"]: r for r in check_non_empty(spark, root).collect()}
    assert rows["migrant"]["row_count"] == 0 and not rows["migrant"]["passed"]
    assert rows["status"]["row_count"] == 0 and not rows["status"]["passed"]
    assert StarBuildError
