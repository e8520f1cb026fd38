"""Visitors present by day, repeat visits and the history of records."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from starmart.plans import destinations, history, visits
from starmart.plans.staging import current_arrivals_of
from starmart.session import run_dir
from tests.support import assert_matches_sql, normalized

CASES = [
    (visits.visitors_present_daily_job, visits.VISITORS_PRESENT_DAILY_SQL),
    (history.arrival_history_job, history.ARRIVAL_HISTORY_SQL),
    (history.arrivals_as_known_job, history.ARRIVALS_AS_KNOWN_SQL),
    (destinations.climate_state_affinity_job, destinations.CLIMATE_STATE_AFFINITY_SQL),
]


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_report_matches_sql(spark, data_dir, dataset, job, sql):
    source = os.path.join(data_dir, dataset)
    assert_matches_sql(job(spark, source), source, sql, places=6)


def test_visits_join_overlapping_stays(spark):
    stays = spark.createDataFrame(
        [(1, 10, 20), (2, 20, 25), (3, 12, 13), (4, 26, None), (5, 40, 30), (6, 10, 11),
         (7, None, 9)], "cicid bigint, arrdate int, depdate int")
    travellers = spark.createDataFrame([(i, 6 if i == 6 else 1) for i in range(1, 8)],
                                       "cicid bigint, traveller_id bigint")
    def day(n):
        return dt.date(1960, 1, 1) + dt.timedelta(n)

    assert sorted(map(tuple, visits.repeat_visits(stays, travellers).collect())) == [
        (1, 1, day(10), day(25), 3, None), (1, 2, day(26), day(26), 1, 1),
        (1, 3, day(40), day(40), 1, 14), (6, 1, day(10), day(11), 1, None)]


def test_every_arrival_is_in_one_visit(spark, small_dir):
    found = visits.repeat_visits_job(spark, small_dir)
    current = visits.current_arrivals_of(spark, small_dir).where("arrdate IS NOT NULL")
    assert found.agg({"records": "sum"}).first()[0] == current.count()
    assert found.where("days_away < 1").isEmpty()


def test_history_does_not_depend_on_the_order_of_loads(spark, small_dir):
    staged = history.stage_arrivals(history.read_raw(spark, small_dir, "arrivals")).where(
        "cicid % 5 = 0").cache()
    results = []
    for months in ([(1, 6), (7, 12)], [(7, 12), (1, 6), (7, 12)]):
        root = run_dir(spark, "history-test")
        for low, high in months:
            history.merge_into_history(spark, staged.where(f"i94mon BETWEEN {low} AND {high}"), root)
        results.append(normalized(history.read_history(spark, root).collect()))
    assert results[0] == results[1]


def test_later_records_change_only_what_is_known_now(spark, small_dir):
    staged = history.stage_arrivals(history.read_raw(spark, small_dir, "arrivals")).cache()
    day = dt.date(2016, 6, 30)
    known = ["i94addr", "arrivals_known", "departures_known"]
    before = history.arrivals_as_known(staged.where("dtadfile <= '20160630'"), (day,))
    after = history.arrivals_as_known(staged.union(staged), (day, day))
    assert normalized(before.select(known).collect()) == normalized(
        after.where("arrivals_known > 0").select(known).collect())
    assert before.where("arrivals_known <> arrivals_now").isEmpty()
    assert history.arrivals_as_known(staged.limit(0)).isEmpty()


@pytest.mark.parametrize("job, shuffles", [(current_arrivals_of, 1),
                                           (history.arrivals_as_known_job, 3)])
def test_raw_rows_are_shuffled_once(spark, small_dir, job, shuffles):
    """Repeats need no shuffle of their own; the other two are of counted groups."""
    plan = job(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == shuffles
