"""Incremental loads: merged current arrivals and the monthly star refresh."""

from __future__ import annotations

import os

import pytest

from starmart.plans import refresh
from starmart.plans.history import dated_records
from starmart.plans.staging import (
    CURRENT_ARRIVALS_TABLE_SQL,
    current_arrivals,
    stage_arrivals,
    typed_arrivals_job,
)
from starmart.plans.star import FACT_TABLE_SQL
from starmart.session import run_dir
from starmart.sources.raw import read_raw
from starmart.sources.tables import read_table, write_table
from starmart.streaming.alerts import overdue_records
from tests.support import assert_matches_sql, normalized


def test_upsert_matches_sql(spark, data_dir):
    source = os.path.join(data_dir, "odd")
    assert_matches_sql(refresh.arrivals_upsert_job(spark, source), source,
                       CURRENT_ARRIVALS_TABLE_SQL)


def test_upsert_ignores_merge_order_and_reruns(spark, data_dir):
    source = os.path.join(data_dir, "odd")
    staged = stage_arrivals(read_raw(spark, source, "arrivals"))
    root = run_dir(spark, "test-upsert")
    months = refresh.extract_months(staged)
    forward = refresh.upsert_months(spark, staged, root + "/a", months)
    backward = refresh.upsert_months(spark, staged, root + "/b", [*reversed(months), months[0]])
    whole = current_arrivals(staged)
    expected = normalized(whole.collect())
    assert normalized(forward.collect()) == expected
    assert normalized(backward.collect()) == expected


def test_monthly_refresh_equals_full_fact(spark, data_dir):
    source = os.path.join(data_dir, "sf0.001")
    fact = refresh.monthly_refresh_job(spark, source)
    assert_matches_sql(fact, source, FACT_TABLE_SQL)


def test_refresh_keeps_other_months_and_ids(spark, data_dir):
    source = os.path.join(data_dir, "sf0.001")
    root = run_dir(spark, "test-refresh")
    refresh.refresh_month(spark, source, root, 1)
    refresh.refresh_month(spark, source, root, 2)
    first = normalized(refresh.stored_fact(spark, root).collect())
    members = normalized(spark.read.parquet(f"{root}/migrant").collect())
    refresh.refresh_month(spark, source, root, 2)
    assert normalized(refresh.stored_fact(spark, root).collect()) == first
    assert normalized(spark.read.parquet(f"{root}/migrant").collect()) == members


def test_merge_rewrites_only_touched_ranges(spark):
    columns = "cicid bigint, i94mon int, dtadfile string, depdate int"
    root = run_dir(spark, "test-ranges")
    first = spark.createDataFrame([(5, 1, "20160101", None), (2_000_005, 1, "20160101", None)],
                                  columns)
    refresh.merge_into_current(spark, first, root, range_width=1_000_000)
    untouched = sorted(os.listdir(f"{root}/current/cicid_range=2"))
    later = spark.createDataFrame([(7, 2, "20160201", None), (5, 2, "20160301", 20500)], columns)
    refresh.merge_into_current(spark, later, root, range_width=1_000_000)
    assert sorted(os.listdir(f"{root}/current/cicid_range=2")) == untouched
    got = sorted(tuple(r) for r in refresh.read_current(spark, root, first.columns).collect())
    assert got == [(5, 2, "20160301", 20500), (7, 2, "20160201", None),
                   (2_000_005, 1, "20160101", None)]


def test_months_are_merged_together_when_the_table_is_read(spark, monkeypatch):
    columns = "cicid bigint, i94mon int, dtadfile string, depdate int"
    root = run_dir(spark, "test-added")
    rows = spark.createDataFrame([(5, month, f"2016{month:02d}01", month) for month in range(1, 7)],
                                 columns)
    merged = []

    def write(df, folder, name, **options):
        merged.append(name)
        return write_table(df, folder, name, **options)

    monkeypatch.setattr(refresh, "write_table", write)
    for _ in range(2):
        current = refresh.upsert_months(spark, rows, root, [*range(1, 7)])
        assert [tuple(row) for row in current.collect()] == [(5, 6, "20160601", 6)]
    assert merged.count("current") == 2


def test_a_merge_stopped_while_replacing_loses_nothing(spark, monkeypatch):
    columns = "cicid bigint, i94mon int, dtadfile string, depdate int"
    root = run_dir(spark, "test-stop")
    refresh.merge_into_current(spark, spark.createDataFrame(
        [(5, 1, "20160101", None), (6, None, "20160101", None)], columns), root)
    later = spark.createDataFrame([(5, 2, "20160301", 20500)], columns)

    def stop(df, folder, name, **options):
        if name == "current":
            # As if the old range were gone and the new one not yet there.
            df.limit(0).write.mode("overwrite").parquet(f"{folder}/current/cicid_range=0")
            raise InterruptedError
        return write_table(df, folder, name, **options)

    with monkeypatch.context() as stopped:
        stopped.setattr(refresh, "write_table", stop)
        with pytest.raises(InterruptedError):
            refresh.merge_into_current(spark, later, root)
    refresh.merge_into_current(spark, later, root)
    got = sorted(tuple(row) for row in refresh.read_current(spark, root, later.columns).collect())
    assert got == [(5, 2, "20160301", 20500), (6, None, "20160101", None)]


def test_a_first_merge_is_stored_once_and_can_be_run_again(spark, monkeypatch):
    columns = "cicid bigint, i94mon int, dtadfile string, depdate int"
    root = run_dir(spark, "test-first")
    rows = spark.createDataFrame(
        [(5, 1, "20160101", None), (5, 2, None, 3), (2_000_005, None, "20160101", None),
         (None, 1, "20160101", None), (5, 1, "20160101", None)], columns)
    written = []

    def stop(df, folder, name, **options):
        written.append(name)
        write_table(df.where("cicid_range = 0"), folder, name, **options)
        raise InterruptedError

    with monkeypatch.context() as stopped:
        stopped.setattr(refresh, "write_table", stop)
        with pytest.raises(InterruptedError):
            refresh.merge_into_current(spark, rows, root)
    assert written == ["current"]
    refresh.merge_into_current(spark, rows, root)
    got = sorted(tuple(row) for row in refresh.read_current(spark, root, rows.columns).collect())
    assert got == [(5, 1, "20160101", None), (2_000_005, None, "20160101", None)]


@pytest.mark.parametrize("combine", [current_arrivals, dated_records, overdue_records])
def test_merged_rows_are_sorted_once(spark, small_dir, monkeypatch, combine):
    """They are combined in the order of the ranges by which they are stored."""
    plans = []

    def keep_plan(df, folder, name, partition_by=()):
        if partition_by:
            by_range = df.sortWithinPartitions(*partition_by)
            plans.append(by_range._jdf.queryExecution().executedPlan().toString())

    monkeypatch.setattr(refresh, "write_table", keep_plan)
    refresh.merge_by_range(spark, typed_arrivals_job(spark, small_dir),
                           run_dir(spark, "test-sorts"), "records", combine)
    assert [plan.count("Sort [") for plan in plans] == [1]


def test_month_attributes_are_the_distinct_ones(spark):
    columns = ("biryear int, gender string, entdepa string, entdepd string, matflag string, "
               "i94visa int, visatype string, visapost string, arrdate int, i94port string")
    rows = [(1980, None, "G", "O", "M", 2, "B2", None, 20500, "NYC"),
            (1980, None, "G", None, None, 2, "B2", None, None, "NYC"),
            (None, None, None, None, None, None, None, None, None, None)]
    staged = spark.createDataFrame([*rows, rows[0]], columns)
    found = refresh.month_attributes(staged)
    for name, own in {"migrant": ["biryear", "gender"], "status": ["entdepa", "entdepd", "matflag"],
                      "visa": ["i94visa", "visatype", "visapost"], "time": ["arrdate"],
                      "port": ["i94port"]}.items():
        assert normalized(found.where(f"of_{name}").select(own).collect()) == normalized(
            staged.select(own).distinct().collect())
    assert refresh.month_attributes(staged.limit(0)).isEmpty()


def test_a_month_is_read_once_for_its_attributes_and_once_for_its_facts(
        spark, small_dir, monkeypatch):
    readers = []

    def write(df, folder, name, **options):
        if any("staged_month" in path for path in df.inputFiles()):
            readers.append(name)
        return write_table(df, folder, name, **options)

    monkeypatch.setattr(refresh, "write_table", write)
    refresh.refresh_month(spark, small_dir, run_dir(spark, "test-scans"), 1)
    assert readers == ["month_attributes", "immigration/i94mon=1"]


def test_a_month_that_becomes_empty_loses_its_facts(spark, data_dir, tmp_path):
    source = os.path.join(data_dir, "sf0.001")
    for name in os.listdir(source):
        os.symlink(os.path.join(source, name), tmp_path / name)
    root = run_dir(spark, "test-empty-month")
    for month in (1, 2):
        refresh.refresh_month(spark, source, root, month)
    facts = read_table(spark, root, "immigration")
    january = facts.where("i94mon = 1").count()
    assert facts.where("i94mon = 2").count() > 0
    os.remove(tmp_path / "arrivals.parquet")
    read_raw(spark, source, "arrivals").where("i94mon = 1").write.parquet(
        str(tmp_path / "arrivals.parquet"))
    refresh.refresh_month(spark, str(tmp_path), root, 2)
    assert refresh.stored_fact(spark, root).count() == january
