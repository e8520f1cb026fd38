"""Cleaning operators on wide tables."""

from __future__ import annotations

from starmart.plans.staging import stage_arrivals
from starmart.sources.raw import read_raw


def test_staged_arrivals_are_compared_only_after_their_shuffle(spark, small_dir):
    staged = stage_arrivals(read_raw(spark, small_dir, "arrivals"))
    plan = staged._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
    assert "Aggregate" not in plan[plan.index("Exchange"):]
