"""Hand-built edge cases of the semantic decisions, on tiny tables built here."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from starmart.functions.dates import calendar_parts, sas_date
from starmart.functions.keys import surrogate_key
from starmart.operators.cleaning import dedup_by_key
from starmart.plans import dimensions as dims
from starmart.plans.destinations import arrivals_by_state, state_population_city_grain
from starmart.plans.fact import fact_immigration
from starmart.plans.staging import (
    STAGED_ARRIVALS_SCHEMA,
    STAGED_DEMOGRAPHICS_SCHEMA,
    stage_temperatures,
)


def test_surrogate_keys_keep_null_parts_apart(spark):
    df = spark.createDataFrame([("a", None), (None, "a"), ("a", "N")], "x string, y string")
    ids = [r[0] for r in df.select(surrogate_key("x", "y")).collect()]
    assert len(set(ids)) == 3 and all(i is not None for i in ids)


def test_sas_days_become_dates_within_years_one_to_9999(spark):
    rows = [(0.0,), (-1.9,), (20513.0,), (20545.0,), (None,), (float("nan"),),
            (float("inf"),), (2936550.0,)]
    df = spark.createDataFrame(rows, "d double").select(F.col("d").try_cast("int").alias("d"))
    got = [r[0] for r in df.select(sas_date("d")).collect()]
    assert got == [dt.date(1960, 1, 1), dt.date(1959, 12, 31), dt.date(2016, 2, 29),
                   dt.date(2016, 4, 1), None, None, None, None]


def test_calendar_parts_use_iso_weeks_and_sunday_first(spark):
    df = spark.createDataFrame([(20454,)], "d int").select(sas_date("d").alias("date"))
    parts = calendar_parts("date")
    row = df.select(*[v.alias(k) for k, v in parts.items()]).first()
    assert (row["year"], row["week"], row["weekday"], row["day"]) == (2016, 53, 6, 1)


def test_dedup_by_key_keeps_the_smallest_row_nulls_first(spark):
    df = spark.createDataFrame([("k", "b"), ("k", "a"), ("k", None)], "key string, v string")
    for parts in (1, 3):
        assert dedup_by_key(df.repartition(parts), ["key"]).collect()[0]["v"] is None


def _demographics(spark, rows):
    return spark.createDataFrame(rows, STAGED_DEMOGRAPHICS_SCHEMA)


def test_state_sums_count_race_rows_while_city_grain_counts_cities(spark):
    city = ("Town", "State", 30.0, 40, 60, 100, 5, 10, 2.5, "SS")
    df = _demographics(spark, [city + ("R1", 1), city + ("R2", 2)])
    assert dims.dim_state(df).first()["total_population"] == 200
    grain = state_population_city_grain(df).first()
    assert grain["total_population"] == 100 and grain["cities"] == 1


def test_temperature_means_skip_nan_readings(spark):
    rows = [("2012-01-01", 1.0, 0.5, "C", "Land", "1N", "1E"),
            ("2012-02-01", float("nan"), float("nan"), "C", "Land", "1N", "1E")]
    raw = spark.createDataFrame(rows, "dt string, average_temperature double, "
                                "average_temperature_uncertainty double, city string, "
                                "country string, latitude string, longitude string")
    row = dims.dim_temperature(stage_temperatures(raw)).first()
    assert (row["average_temperature"], row["average_temperature_uncertainty"]) == (1.0, 0.5)


def test_bridge_keeps_unmatched_rows_of_both_sides(spark):
    countries = spark.createDataFrame([(1, "FRANCE"), (2, "CHINA, PRC")],
                                      "country_code bigint, country string")
    temps = spark.createDataFrame([(10, "France", 5.0, 0.1), (11, "China", 7.0, 0.2)],
                                  "temperature_id bigint, country string, "
                                  "average_temperature double, "
                                  "average_temperature_uncertainty double")
    rows = {(r["country_code"], r["country"], r["temperature_id"])
            for r in dims.bridge_country_temperature(countries, temps).collect()}
    assert rows == {(1, "FRANCE", 10), (2, "CHINA, PRC", None), (None, None, 11)}


def _arrival(cicid, port, gender, addr):
    values = {c.split()[0]: None for c in STAGED_ARRIVALS_SCHEMA.split(", ")}
    values.update(cicid=cicid, i94port=port, gender=gender, i94addr=addr, biryear=1980,
                  arrdate=20454, i94res=1)
    return tuple(values.values())


def test_fact_keeps_unknown_ports_and_null_genders_and_drops_null_cicids(spark):
    staged = spark.createDataFrame([_arrival(1, "ZZZ", None, "A"), _arrival(None, "AAA", "F", "A"),
                                    _arrival(2, "AAA", "F", "X")], STAGED_ARRIVALS_SCHEMA)
    airport = spark.createDataFrame([("AAA",)], "ident string")
    bridge = spark.createDataFrame([], "country_code bigint, country string, "
                                   "temperature_id bigint, average_temperature double, "
                                   "average_temperature_uncertainty double")
    state = spark.createDataFrame([("A", "Alpha", 5), ("X", "None", 7)],
                                  "state_code string, state string, foreign_born bigint")
    fact = fact_immigration(staged, airport, bridge, dims.dim_migrant(staged),
                            dims.dim_status(staged), dims.dim_visa(staged), state,
                            dims.dim_time(staged))
    rows = {r["cicid"]: r for r in fact.collect()}
    assert set(rows) == {1, 2}
    assert rows[1]["ident"] is None and rows[1]["migrant_id"] is not None
    assert rows[2]["ident"] == "AAA"
    top = [tuple(r) for r in arrivals_by_state(fact, state).collect()]
    assert top == [("Alpha", 5, 1)]
