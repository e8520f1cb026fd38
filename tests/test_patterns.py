"""Overstay patterns against a count of every combination."""

from __future__ import annotations

import os

import pytest

from starmart.plans import patterns
from starmart.plans.staging import current_arrivals, staged_arrivals
from tests.support import assert_matches_sql


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_patterns_match_sql(spark, data_dir, dataset):
    source = os.path.join(data_dir, dataset)
    assert_matches_sql(patterns.overstay_patterns_job(spark, source), source,
                       patterns.OVERSTAY_PATTERNS_SQL)


def test_no_arrivals_and_no_overstays(spark, small_dir):
    current = current_arrivals(staged_arrivals(spark, small_dir))
    assert patterns.overstay_patterns(current.limit(0)).isEmpty()
    left = current.where("depdate IS NULL")
    found = patterns.overstay_patterns(left, min_share=0.2, as_of="1990-01-01").collect()
    assert found and all((row.overstays, row.lift) == (0, None) for row in found)
