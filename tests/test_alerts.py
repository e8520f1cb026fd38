"""Overstay alerts: whole tables against SQL, and records that come late or repeatedly."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from starmart.session import run_dir
from starmart.sources.raw import raw_schema, read_raw
from starmart.streaming import alerts
from tests.support import assert_matches_sql


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_alerts_match_sql(spark, data_dir, dataset):
    source = os.path.join(data_dir, dataset)
    assert_matches_sql(alerts.overstay_alerts_job(spark, source), source,
                       alerts.OVERSTAY_ALERTS_SQL)


def test_order_batches_and_restarts_do_not_matter(spark, small_dir):
    """Rows come newest first, a quarter at a time, some of them twice."""
    whole = sorted(map(tuple, alerts.overstay_alerts_job(spark, small_dir).collect()), key=str)
    landing, root = run_dir(spark, "landing"), run_dir(spark, "alerts")
    rows = read_raw(spark, small_dir, "arrivals").where("cicid IS NOT NULL")
    for quarter in (3, 1, 2, 0, 1):
        rows.where(f"floor(i94mon) % 4 = {quarter}").coalesce(1).write.mode("append").parquet(landing)
        found = alerts.stream_overstay_alerts(spark, landing, root)
    assert sorted(map(tuple, found.collect()), key=str) == whole


def day(text):
    return dt.date.fromisoformat(text)


def test_alerts_end_restart_and_are_withdrawn(spark):
    landing, root = run_dir(spark, "landing"), run_dir(spark, "alerts")
    schema = raw_schema("arrivals")

    def land(*records):
        rows = [dict(cicid=cicid, dtadfile=filed, dtaddto=until, depdate=left, i94port="PRT")
                for cicid, filed, until, left in records]
        spark.createDataFrame([[row.get(name) for name in schema.names] for row in rows], schema) \
            .coalesce(1).write.mode("append").parquet(landing)
        return {(row.cicid, row.raised_on): row.ended_on
                for row in alerts.stream_overstay_alerts(spark, landing, root).collect()}

    first = [(1, "20160301", "03102016", None), (2, "20160301", "D/S", None),
             (3, "20160301", "04012016", None), (4, "20160320", "01012016", None)]
    assert land(*first) == {(1, day("2016-03-11")): None, (4, day("2016-03-20")): None}
    # A later day raises alerts that were set before; an extension ends one and sets the next.
    assert land((1, "20160312", "03152016", None), (9, "20160405", None, None)) == {
        (1, day("2016-03-11")): day("2016-03-12"), (1, day("2016-03-16")): None,
        (3, day("2016-04-02")): None, (4, day("2016-03-20")): None}
    # A departure filed on the day before the alert, but received late, withdraws it.
    assert land((3, "20160401", "04012016", 20500.0), (4, "20160325", "02012016", None)) == {
        (1, day("2016-03-11")): day("2016-03-12"), (1, day("2016-03-16")): None,
        (4, day("2016-03-20")): None}
