"""Nearest places and text links against brute force on small and dirty tables."""

from __future__ import annotations

import math
import os
import random

import pytest

from starmart.operators.sphere import nearest_places
from starmart.plans import places
from tests.support import assert_matches_sql


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [
    (places.airport_climate_job, places.AIRPORT_CLIMATE_SQL),
    (places.port_airport_links_job, places.PORT_AIRPORT_LINKS_SQL)],
    ids=["airport_climate", "port_airport_links"])
def test_job_matches_all_pairs(spark, data_dir, dataset, job, sql):
    source = os.path.join(data_dir, dataset)
    assert_matches_sql(job(spark, source), source, sql, places=5)


def distance(a, b):
    """Great-circle distance in kilometres between (latitude, longitude) pairs."""
    (p, q), (r, s) = (map(math.radians, place) for place in (a, b))
    x = math.cos(r) * math.sin(s - q)
    y = math.cos(p) * math.sin(r) - math.sin(p) * math.cos(r) * math.cos(s - q)
    z = math.sin(p) * math.sin(r) + math.cos(p) * math.cos(r) * math.cos(s - q)
    return 6371 * math.atan2(math.hypot(x, y), z)


@pytest.mark.parametrize("spread", [90, 3, 0.01])
def test_nearest_place_equals_brute_force(spark, spread):
    generator = random.Random(1)

    def position():
        latitude = generator.choice([generator.uniform(-90, 90), 90 - generator.random() * spread])
        return latitude, generator.choice([generator.uniform(-180, 180), 180.0, -180.0, 0.0])

    there = [(name, *position()) for name in range(150)]
    there += [(name + 1000, *place) for name, *place in there[:20]]
    points = [(number, *position()) for number in range(200)]
    points += [(900, 90.0, 0.0), (901, -90.0, 10.0), (902, 0.0, -180.0), (903, there[3][1], there[3][2])]
    found = {row.id: row for row in nearest_places(
        spark.createDataFrame(points, "id int, latitude double, longitude double"),
        spark.createDataFrame(there, "name int, latitude double, longitude double"),
        ["name"]).collect()}
    assert len(found) == len(points)
    for number, *point in points:
        least = min((round(distance(point, place), 5), name) for name, *place in there)
        assert found[number].distance_km == pytest.approx(least[0], abs=1e-4)
        assert found[number].place.name == least[1]


def test_a_single_place_is_found_from_everywhere(spark):
    points = spark.createDataFrame([(1, 10.0, 20.0), (2, -10.0, -160.0)],
                                   "id int, latitude double, longitude double")
    place = points.where("id = 1").withColumnRenamed("id", "name")
    found = {row.id: row.distance_km for row in nearest_places(points, place, ["name"]).collect()}
    assert found == {1: 0, 2: pytest.approx(6371 * math.pi)}
    assert nearest_places(points, place.where("false"), ["name"]).isEmpty()


def test_positions_that_cannot_be_read_are_missing(spark):
    airports = spark.createDataFrame(
        [("A", "179.5, 0"), ("B", "NaN, 0"), ("C", "181, 0"), ("D", None), ("E", "5"), ("F", "")],
        "ident string, coordinates string")
    readings = spark.createDataFrame(
        [("East", "X", "0.0N", "170.0E", 20.0), ("West", "X", "0.0S", "179.5W", 10.0),
         ("West", "X", "0.0S", "179.5W", 12.0), ("Off", "X", "0.0N", "179.5", 1.0),
         ("Mute", "X", "0.0N", "179.5E", None)],
        "city string, country string, latitude string, longitude string, average_temperature double")
    found = {row.ident: (row.city, row.local_temperature)
             for row in places.airport_climate(airports, readings).collect()}
    assert found == {"A": ("West", 11.0)} | {name: (None, None) for name in "BCDEF"}


def test_port_links_follow_state_type_and_ident(spark):
    ports = spark.createDataFrame([
        ("P1", "Saint-Mary, AB"), ("P2", "SAINT MARY, ZZ"), ("P3", "Collapsed (P1)"),
        ("P4", "Qqq, AB"), ("P5", "Élan"), ("P6", None)], "code string, label string")
    airports = spark.createDataFrame([
        ("b", "small_airport", "Saint Mary", "US-AB", None),
        ("c", "large_airport", "Other field", "US-AB", "saint/mary"),
        ("a", "large_airport", "Saint Mary", "US-AB", "Saint Mary"),
        ("0", "heliport", "Saint Mary", "US-CD", "élan"),
    ], "ident string, type string, name string, iso_region string, municipality string")
    found = {row.port_code: (row.ident, row.score)
             for row in places.port_airport_links(ports, airports).collect()}
    assert found == {"P1": ("a", 1.0), "P2": ("a", 1.0), "P3": (None, None), "P4": (None, None),
                     "P5": ("0", 1.0), "P6": (None, None)}
