"""Links between places: airports and the nearest climate, ports and their airports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.lookups import sized_broadcast
from starmart.operators.sphere import nearest_places
from starmart.plans.codes import (
    CODE_LIST_SQL,
    PORT_LIST,
    latest_entries,
    stored_entries,
)
from starmart.plans.dimensions import DIMENSION_CTES, dim_airport
from starmart.plans.staging import staged_airports, staged_temperatures, with_staging
from starmart.session import run_dir
from starmart.sources.tables import read_table, write_table

CITY = ["city", "country", "latitude", "longitude"]
_NUMBER = r"[-+]?(?:\d+\.?\d*|\.\d+)"


def _degrees(text: Column, pattern: str, group: int, most: int) -> Column:
    """A part of ``text`` as degrees; null if it can't be read or is over ``most``."""
    # One expression, since an empty match must not reach the cast.
    value = F.when(text.rlike(pattern), F.regexp_extract(text, pattern, group)).try_cast("double")
    return F.when(F.abs(value) <= most, value)


def _signed(text: Column, positive: str, negative: str, most: int) -> Column:
    """Degrees written with a letter for their side, like ``57.05N``."""
    value = _degrees(text, rf"^\s*(\d+\.?\d*|\.\d+)[{positive}{negative}]\s*$", 1, most)
    return F.when(F.rtrim(text).endswith(negative), -value).otherwise(value)


def city_climates(readings: DataFrame) -> DataFrame:
    """Each city with its mean temperature and its position in degrees."""
    cities = readings.groupBy(*CITY).agg(F.avg("average_temperature").alias("local_temperature"))
    return cities.where(F.col("local_temperature").isNotNull()).select(
        "city", "country", F.col("latitude").alias("city_latitude"),
        F.col("longitude").alias("city_longitude"), "local_temperature",
        _signed(F.col("latitude"), "N", "S", 90).alias("latitude"),
        _signed(F.col("longitude"), "E", "W", 180).alias("longitude")).dropna(
        subset=["latitude", "longitude"])


def airport_climate(airport: DataFrame, readings: DataFrame) -> DataFrame:
    """Every airport with the nearest city that has temperature readings.

    ``airport`` is the airport dimension, whose coordinates read ``longitude, latitude``.
    Cities are told apart by name, country and position as written; of equally near
    ones the least by these is taken.  An airport without a readable position, or any
    airport if no city has one, keeps nulls.
    """
    pattern = rf"^\s*({_NUMBER})\s*,\s*({_NUMBER})\s*$"
    located = airport.select(
        F.col("ident").alias("id"), _degrees(F.col("coordinates"), pattern, 2, 90).alias("latitude"),
        _degrees(F.col("coordinates"), pattern, 1, 180).alias("longitude"))
    found = nearest_places(
        located.dropna(), city_climates(readings),
        ["city", "country", "city_latitude", "city_longitude"])
    return airport.select("ident").join(found, F.col("ident") == F.col("id"), "left").select(
        "ident", "place.city", "place.country", "place.city_latitude", "place.city_longitude",
        "distance_km", "place.local_temperature")


def airport_climate_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Local climate of every listed airport, from the staged temperature readings."""
    return airport_climate(dim_airport(staged_airports(spark, source_dir)),
                           staged_temperatures(spark, source_dir))


# Airport types from the likeliest port of entry down; all others come last.
AIRPORT_TYPES = ["large_airport", "medium_airport", "small_airport"]
# Labels that stand for no place.
NO_PLACE = "^(Collapsed|No PORT Code)"


def text_pieces(text: Column) -> Column:
    """The distinct runs of three characters of a text, for comparing spellings.

    Letters are upper-cased, anything but letters and digits is one space, and one
    space stands at either end.  Null has no pieces.
    """
    plain = F.concat(F.lit(" "), F.trim(F.regexp_replace(F.upper(text), r"[^\p{L}\p{Nd}]+", " ")),
                     F.lit(" "))
    starts = F.when(F.length(plain) > 2, F.sequence(F.lit(1), F.length(plain) - 2))
    return F.coalesce(F.array_distinct(F.transform(starts, lambda at: F.substring(plain, at, F.lit(3)))),
                      F.array().cast("array<string>"))


def port_places(ports: DataFrame) -> DataFrame:
    """Each listed port (code, label) with the place and the state region its label names."""
    label = F.col("label")
    tail = F.substring_index(label, ",", -1)
    named = label.contains(",")
    place = F.when(named, F.expr("substring(label, 1, length(label) - length(substring_index("
                                 "label, ',', -1)) - 1)")).otherwise(label)
    state = F.when(named, F.substring(F.regexp_replace(tail, " ", ""), 1, 2))
    return ports.where(~label.rlike(NO_PLACE)).select(
        "code", text_pieces(place).alias("pieces"), F.concat(F.lit("US-"), state).alias("region"))


def port_airport_links(ports: DataFrame, airport: DataFrame) -> DataFrame:
    """The airport whose municipality or name is most like the place of each port.

    ``ports`` has the codes and labels of the port list.  Two texts are as alike as the
    share of their pieces that both have.  If the airports of the port's state are listed,
    only they are compared.  Ties go to the larger type of airport, then the least ident.
    Ports that name no place, or share no piece with any airport, keep nulls.

    The port list is a short code list and its pieces are broadcast.  Each different text
    of a region is compared once, and only with the ports that it shares a piece with.
    """
    places = port_places(ports)
    regions = airport.select("iso_region").distinct()
    places = places.join(regions, F.col("region") == F.col("iso_region"), "left").select(
        "code", "pieces", F.col("iso_region").alias("only_region"))
    wanted = sized_broadcast(places.select(
        "code", "only_region", F.size("pieces").alias("size"), F.explode("pieces").alias("piece")))

    listed = airport.select("ident", "type", "name", "iso_region",
                            F.explode(F.array("municipality", "name")).alias("text"))
    texts = listed.where(F.col("text").isNotNull()).select("iso_region", "text").distinct()
    pieces = texts.withColumn("pieces", text_pieces(F.col("text"))).select(
        "iso_region", "text", F.size("pieces").alias("text_size"), F.explode("pieces").alias("piece"))
    shared = pieces.join(wanted, "piece").where(
        F.col("only_region").isNull() | (F.col("only_region") == F.col("iso_region"))).groupBy(
        "code", "iso_region", "text", "size", "text_size").agg(F.count("piece").alias("both"))
    score = F.col("both") / (F.col("size") + F.col("text_size") - F.col("both"))
    # Only the best texts of a port can name its airport.
    scored = shared.select("code", "iso_region", "text", score.alias("score"))
    best = scored.groupBy("code").agg(F.max("score").alias("score"))
    best_texts = scored.join(best, ["code", "score"])

    rank = F.coalesce(F.array_position(F.array(*map(F.lit, AIRPORT_TYPES)), F.col("type")), F.lit(0))
    rank = F.when(rank == 0, len(AIRPORT_TYPES) + 1).otherwise(rank)
    chosen = listed.join(best_texts, ["iso_region", "text"]).groupBy("code", "score").agg(
        F.min(F.struct(rank.alias("rank"), "ident", "name")).alias("airport"))
    return ports.select(F.col("code").alias("port_code"), F.col("label").alias("port_label")).join(
        chosen, F.col("port_code") == F.col("code"), "left").select(
        "port_code", "port_label", "airport.ident", F.col("airport.name").alias("airport_name"),
        "score")


def port_airport_links_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The likeliest airport of every port in the code-list description."""
    root = run_dir(spark, "port-links")
    write_table(dim_airport(staged_airports(spark, source_dir)), root, "airport")
    ports = latest_entries(stored_entries(spark, source_dir, root), PORT_LIST)
    return port_airport_links(ports, read_table(spark, root, "airport"))


# Reference SQL (DuckDB) over the raw tables: every pair is compared.
AIRPORT_CLIMATE_SQL = with_staging(r"""
SELECT ident, city, country, latitude AS city_latitude, longitude AS city_longitude,
       distance_km, local_temperature
FROM dim_airport LEFT JOIN (
  SELECT a.ident AS id, c.*, 6371.0 * 2 * asin(least(1, sqrt(
           pow(sin(radians(c.lat - a.lat) / 2), 2)
           + cos(radians(a.lat)) * cos(radians(c.lat)) * pow(sin(radians(c.lon - a.lon) / 2), 2))))
           AS distance_km,
         row_number() OVER (PARTITION BY a.ident ORDER BY round(distance_km, 6), city, country,
                            latitude, longitude) AS n
  FROM (SELECT ident, TRY_CAST(split_part(coordinates, ',', 1) AS DOUBLE) AS lon,
               TRY_CAST(split_part(coordinates, ',', 2) AS DOUBLE) AS lat FROM dim_airport) a,
       (SELECT city, country, latitude, longitude, avg(average_temperature) AS local_temperature,
               TRY_CAST(regexp_replace(latitude, '[NS]$', '') AS DOUBLE)
                 * CASE WHEN latitude LIKE '%S' THEN -1 ELSE 1 END AS lat,
               TRY_CAST(regexp_replace(longitude, '[EW]$', '') AS DOUBLE)
                 * CASE WHEN longitude LIKE '%W' THEN -1 ELSE 1 END AS lon
        FROM staged_temperatures WHERE average_temperature IS NOT NULL
        GROUP BY city, country, latitude, longitude) c
  WHERE abs(a.lat) <= 90 AND abs(c.lat) <= 90 AND abs(a.lon) <= 180 AND abs(c.lon) <= 180) near
ON ident = id AND n = 1
""", *DIMENSION_CTES)

_PIECES_SQL = r"""
list_distinct(list_transform(
  range(1, length(' ' || trim(regexp_replace(upper({text}), '[^\p{{L}}\p{{Nd}}]+', ' ', 'g')) || ' ') - 1),
  lambda i: substr(' ' || trim(regexp_replace(upper({text}), '[^\p{{L}}\p{{Nd}}]+', ' ', 'g')) || ' ',
                    i, 3)))
"""


def _likeness_sql(text: str) -> str:
    return (f"len(list_intersect(place, {text}))::DOUBLE / "
            f"len(list_distinct(list_concat(place, {text})))")


PORT_AIRPORT_LINKS_SQL = with_staging(f"""
SELECT code AS port_code, label AS port_label, ident, name AS airport_name, score
FROM ports LEFT JOIN (
  SELECT p.code AS port, a.ident, a.name,
         greatest(coalesce({_likeness_sql('a.town')}, 0), coalesce({_likeness_sql('a.title')}, 0))
           AS score,
         row_number() OVER (PARTITION BY p.code ORDER BY score DESC, CASE a.type
           WHEN 'large_airport' THEN 1 WHEN 'medium_airport' THEN 2 WHEN 'small_airport' THEN 3
           ELSE 4 END, a.ident) AS n
  FROM (SELECT code, {_PIECES_SQL.format(text="regexp_replace(label, ',[^,]*$', '')")} AS place,
               'US-' || substr(replace(regexp_extract(label, ',([^,]*)$', 1), ' ', ''), 1, 2) AS region
        FROM ports WHERE NOT regexp_matches(label, '^(Collapsed|No PORT Code)')) p
  JOIN (SELECT *, {_PIECES_SQL.format(text='municipality')} AS town,
               {_PIECES_SQL.format(text='name')} AS title FROM dim_airport) a
  ON a.iso_region = p.region OR p.region NOT IN (SELECT iso_region FROM dim_airport)) best
ON code = port AND n = 1 AND score > 0
""", *DIMENSION_CTES, ("entries", CODE_LIST_SQL), ("ports", f"""
  SELECT code, arg_max(label, line_no) AS label FROM entries WHERE list_name = '{PORT_LIST}'
  GROUP BY code"""))
