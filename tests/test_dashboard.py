"""Dashboard totals against totals counted afresh, load by load."""

from __future__ import annotations

import os

import pytest

from starmart.plans import dashboard
from starmart.plans.staging import current_arrivals, stage_arrivals
from starmart.session import run_dir
from starmart.sources import tables
from starmart.sources.raw import read_raw
from tests.support import assert_matches_sql


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_totals_match_sql(spark, data_dir, dataset):
    source = os.path.join(data_dir, dataset)
    assert_matches_sql(dashboard.dashboard_daily_refresh_job(spark, source), source,
                       dashboard.DASHBOARD_TOTALS_SQL)


@pytest.fixture(scope="module")
def records(spark, small_dir):
    """Staged records cut down to few cicids, so that most are re-issued several times."""
    root = run_dir(spark, "records")
    staged = stage_arrivals(read_raw(spark, small_dir, "arrivals")).where("cicid % 7 = 0")
    tables.write_table(staged.selectExpr(
        "cicid % 40 * 700000 AS cicid", *staged.columns[1:]), root, "records")
    return tables.read_table(spark, root, "records")


def counted_afresh(rows):
    current = dashboard._counted(current_arrivals(rows), 1)
    return rows_of(current.groupBy(*dashboard.KEYS).agg({"arrivals": "sum", "departed": "sum"}))


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_each_load_gives_the_totals_of_all_rows_loaded(spark, records):
    root = run_dir(spark, "loads")
    months = [2, 12, 1, 6]
    for number, month in enumerate(months, 1):
        dashboard.load_records(spark, records.where(f"i94mon = {month}"), root)
        loaded = records.where(records["i94mon"].isin(months[:number]))
        expected = [(day, state, visa, *sorted((a, b), reverse=True))
                    for day, state, visa, a, b in counted_afresh(loaded)]
        assert rows_of(dashboard.read_totals(spark, root)) == sorted(expected, key=str)
    before = rows_of(dashboard.read_totals(spark, root))
    dashboard.load_records(spark, records.where(f"i94mon = {months[0]}"), root)
    assert rows_of(dashboard.read_totals(spark, root)) == before


def test_a_load_leaves_the_stored_records_of_earlier_loads(spark, records):
    """A day's load must not cost as much as the whole history."""
    root = run_dir(spark, "kept")
    dashboard.load_records(spark, records.where("i94mon = 1"), root)
    stored = set(tables.read_table(spark, root, "dashboard_records").inputFiles())
    dashboard.load_records(spark, records.where("i94mon = 2"), root)
    assert stored < set(tables.read_table(spark, root, "dashboard_records").inputFiles())


@pytest.mark.parametrize("writes", [3, 5, 6, 7])
def test_a_load_that_stops_can_be_repeated(spark, records, monkeypatch, writes):
    """Stop the second load at one of its writes; the next run still counts once."""
    root = run_dir(spark, "stopped")
    dashboard.load_records(spark, records.where("i94mon = 1"), root)
    done = []

    def write_or_stop(*args, **kwargs):
        done.append(args[2])
        if len(done) == writes:
            raise InterruptedError
        return original(*args, **kwargs)

    original = tables.write_table
    with monkeypatch.context() as patch:
        patch.setattr(tables, "write_table", write_or_stop)
        patch.setattr(dashboard, "write_table", write_or_stop)
        with pytest.raises(InterruptedError):
            dashboard.load_records(spark, records.where("i94mon <> 1"), root)
    dashboard.load_records(spark, records.where("i94mon <> 1"), root)
    expected = run_dir(spark, "whole")
    dashboard.load_records(spark, records, expected)
    assert rows_of(dashboard.read_totals(spark, root)) == rows_of(
        dashboard.read_totals(spark, expected))
