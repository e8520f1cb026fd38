"""Destination reports against reference SQL, and the correlation against numpy."""

from __future__ import annotations

import os

import numpy as np
import pytest

from starmart.plans import destinations
from tests.support import assert_matches_sql

CASES = [
    ("arrivals_per_foreign_born", destinations.ARRIVALS_PER_FOREIGN_BORN_SQL),
    ("climate_by_destination", destinations.CLIMATE_BY_DESTINATION_SQL),
    ("state_population_city_grain", destinations.STATE_POPULATION_CITY_GRAIN_SQL),
    ("city_match_rate", destinations.CITY_MATCH_RATE_SQL),
    ("arrivals_with_state", destinations.ARRIVALS_WITH_STATE_SQL),
]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_destination_report_matches_sql(spark, data_dir, dataset, name, sql):
    source = os.path.join(data_dir, dataset)
    job = getattr(destinations, f"{name}_job")
    assert_matches_sql(job(spark, source), source, sql, places=6)


def test_correlation_matches_numpy(spark):
    rows = [("A", 1.0, 0.1), ("B", 2.0, 0.25), ("C", 4.0, 0.3), ("D", None, 0.9), ("E", 3.0, None)]
    df = spark.createDataFrame(rows, "s string, x double, y double")
    out = destinations.pearson(df, "x", "y").first()
    assert out["states"] == 3
    assert out["correlation"] == pytest.approx(np.corrcoef([1, 2, 4], [0.1, 0.25, 0.3])[0, 1])
    flat = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0)], "x double, y double")
    assert destinations.pearson(flat, "x", "y").first()["correlation"] is None
    single = spark.createDataFrame([(1.0, 2.0)], "x double, y double")
    assert destinations.pearson(single, "x", "y").first()["correlation"] is None
