"""Temperature reports against reference SQL on clean and dirty tables."""

from __future__ import annotations

import os

import pytest

from starmart.plans import climate
from tests.support import assert_matches_sql

CASES = [
    ("temperature_monthly_climatology", climate.TEMPERATURE_MONTHLY_CLIMATOLOGY_SQL),
    ("temperature_trend_by_country", climate.TEMPERATURE_TREND_BY_COUNTRY_SQL),
    ("city_temperature_anomaly", climate.CITY_TEMPERATURE_ANOMALY_SQL),
    ("temperature_gap_fill", climate.TEMPERATURE_GAP_FILL_SQL),
]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_climate_report_matches_sql(spark, data_dir, dataset, name, sql):
    source = os.path.join(data_dir, dataset)
    job = getattr(climate, f"{name}_job")
    assert_matches_sql(job(spark, source), source, sql, places=6)


def test_gap_fill_interpolates_between_observed_months(spark):
    rows = [("2000-01-01", 1.0), ("2000-02-01", None), ("2000-03-01", float("nan")),
            ("2000-04-01", 4.0), ("2000-04-01", 6.0), ("2000-06-01", 11.0)]
    raw = spark.createDataFrame(
        [(d, t, None, "C", "K", "1N", "1E") for d, t in rows],
        "dt string, average_temperature double, average_temperature_uncertainty double, "
        "city string, country string, latitude string, longitude string")
    out = {str(r["dt"]): (r["temperature"], r["source"])
           for r in climate.temperature_gap_fill(raw).collect()}
    assert out["2000-01-01"] == (1.0, "observed")
    assert out["2000-02-01"] == (pytest.approx(2.333333333), "interpolated")
    assert out["2000-04-01"] == (5.0, "observed")
    assert out["2000-05-01"] == (8.0, "interpolated")
    assert len(out) == 6
