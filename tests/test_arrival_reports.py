"""Arrival reports against reference SQL, on clean and dirty generated tables."""

from __future__ import annotations

import os

import pytest

from starmart.plans import arrivals as reports
from tests.support import assert_matches_sql

CASES = [
    ("arrivals_by_port_month", reports.ARRIVALS_BY_PORT_MONTH_SQL),
    ("arrivals_by_residence_month", reports.ARRIVALS_BY_RESIDENCE_MONTH_SQL),
    ("top_ports_by_month", reports.TOP_PORTS_BY_MONTH_SQL),
    ("visa_mix_by_state", reports.VISA_MIX_BY_STATE_SQL),
    ("airline_share_by_port", reports.AIRLINE_SHARE_BY_PORT_SQL),
    ("mode_mix_by_port", reports.MODE_MIX_BY_PORT_SQL),
    ("stay_length_stats", reports.STAY_LENGTH_STATS_SQL),
    ("overstay_report", reports.OVERSTAY_REPORT_SQL),
    ("daily_arrivals_rolling", reports.DAILY_ARRIVALS_ROLLING_SQL),
    ("arrivals_cube", reports.ARRIVALS_CUBE_SQL),
    ("age_band_by_residence", reports.AGE_BAND_BY_RESIDENCE_SQL),
    ("late_arrival_report", reports.LATE_ARRIVAL_REPORT_SQL),
    ("cicid_versions", reports.CICID_VERSIONS_SQL),
    ("arrivals_by_port_state_flow", reports.ARRIVALS_BY_PORT_STATE_FLOW_SQL),
    ("visa_overstay_rate", reports.VISA_OVERSTAY_RATE_SQL),
]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(spark, data_dir, dataset, name, sql):
    source = os.path.join(data_dir, dataset)
    job = getattr(reports, f"{name}_job")
    assert_matches_sql(job(spark, source), source, sql)


def test_shares_sum_to_one(spark, data_dir):
    source = os.path.join(data_dir, "odd")
    out = reports.airline_share_by_port_job(spark, source)
    totals = out.groupBy("i94port").sum("share").collect()
    assert all(abs(r[1] - 1.0) < 1e-9 for r in totals)


def test_cube_levels_sum_to_total(spark, data_dir):
    source = os.path.join(data_dir, "odd")
    out = reports.arrivals_cube_job(spark, source)
    per_level = {r["level"]: r["sum(arrivals)"] for r in out.groupBy("level").sum("arrivals").collect()}
    assert len(per_level) == 8 and len(set(per_level.values())) == 1
