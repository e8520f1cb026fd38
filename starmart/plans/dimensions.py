"""Dimensions of the arrivals star schema and the country-temperature bridge.

Attribute dimensions (migrant, status, visa) hold one member per distinct
combination of attributes, null being a value of its own; their ids hash the
natural key, so the same member keeps its id across rebuilds and loads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import calendar_parts, sas_date
from starmart.functions.keys import surrogate_key, surrogate_key_sql
from starmart.functions.rounding import rounded_mean, rounded_mean_sql
from starmart.operators.cleaning import dedup_by_key

# Output columns of every stored star-schema table, in order, with types.
STAR_COLUMNS: dict[str, list[tuple[str, str]]] = {
    "migrant": [("migrant_id", "bigint"), ("birth_year", "int"), ("gender", "string")],
    "status": [("status_flag_id", "bigint"), ("arrival_flag", "string"),
               ("departure_flag", "string"), ("match_flag", "string")],
    "visa": [("visa_id", "bigint"), ("i94visa", "int"), ("visatype", "string"),
             ("visapost", "string")],
    "state": [("state_code", "string"), ("state", "string"), ("median_age", "double"),
              ("total_population", "bigint"), ("male_population", "bigint"),
              ("female_population", "bigint"), ("foreign_born", "bigint"),
              ("average_household_size", "double")],
    "time": [("arrdate", "int"), ("arrival_date", "date"), ("day", "int"),
             ("month", "int"), ("year", "int"), ("week", "int"), ("weekday", "int")],
    "airport": [("ident", "string"), ("type", "string"), ("iata_code", "string"),
                ("name", "string"), ("iso_country", "string"), ("iso_region", "string"),
                ("municipality", "string"), ("gps_code", "string"),
                ("coordinates", "string"), ("elevation_ft", "double")],
    "temperature": [("temperature_id", "bigint"), ("country", "string"),
                    ("average_temperature", "double"),
                    ("average_temperature_uncertainty", "double")],
    "country": [("country_code", "bigint"), ("country", "string")],
    "country_temperature_mapping": [
        ("country_code", "bigint"), ("country", "string"), ("temperature_id", "bigint"),
        ("average_temperature", "double"), ("average_temperature_uncertainty", "double")],
    "immigration": [
        ("cicid", "bigint"), ("i94res", "int"), ("depdate", "int"), ("i94mode", "int"),
        ("i94port", "string"), ("i94cit", "int"), ("i94addr", "string"),
        ("airline", "string"), ("fltno", "string"), ("ident", "string"),
        ("country_code", "bigint"), ("temperature_id", "bigint"), ("migrant_id", "bigint"),
        ("status_flag_id", "bigint"), ("visa_id", "bigint"), ("state_code", "string"),
        ("arrdate", "int")],
}

# Primary key of each stored table that declares one.
PRIMARY_KEYS = {
    "migrant": "migrant_id", "status": "status_flag_id", "visa": "visa_id",
    "state": "state_code", "time": "arrdate", "airport": "ident",
    "temperature": "temperature_id", "country": "country_code", "immigration": "cicid",
}

# Natural key of the attribute dimensions, as (stored column, staged column).
MEMBER_KEYS = {
    "migrant": [("birth_year", "biryear"), ("gender", "gender")],
    "status": [("arrival_flag", "entdepa"), ("departure_flag", "entdepd"),
               ("match_flag", "matflag")],
    "visa": [("i94visa", "i94visa"), ("visatype", "visatype"), ("visapost", "visapost")],
}
MEMBER_IDS = {"migrant": "migrant_id", "status": "status_flag_id", "visa": "visa_id"}


def attribute_dimension(staged: DataFrame, name: str) -> DataFrame:
    """Members of dimension ``name``: distinct attribute tuples with hashed ids."""
    pairs = MEMBER_KEYS[name]
    members = staged.select(*[F.col(src).alias(dst) for dst, src in pairs]).distinct()
    key = surrogate_key(*[dst for dst, _ in pairs]).alias(MEMBER_IDS[name])
    return members.select(key, *[dst for dst, _ in pairs])


def dim_migrant(staged: DataFrame) -> DataFrame:
    """One member per distinct (birth year, gender) pair."""
    return attribute_dimension(staged, "migrant")


def dim_status(staged: DataFrame) -> DataFrame:
    """One member per distinct (arrival, departure, match) flag triple."""
    return attribute_dimension(staged, "status")


def dim_visa(staged: DataFrame) -> DataFrame:
    """One member per distinct (visa category, class, issuing post) triple."""
    return attribute_dimension(staged, "visa")


def dim_time(staged: DataFrame) -> DataFrame:
    """One row per distinct arrival day number with its date and calendar parts."""
    days = staged.select("arrdate").distinct()
    date = sas_date(F.col("arrdate"))
    parts = calendar_parts(date)
    return days.select("arrdate", date.alias("arrival_date"),
                       *[parts[p].alias(p) for p in ("day", "month", "year", "week", "weekday")])


def dim_state(demographics: DataFrame, drop_incomplete: bool = True) -> DataFrame:
    """Population sums and rounded mean age and household size per state.

    Every row counts, so a city adds its city-level figures once per race row.
    Groups with a null in any output column are dropped.
    """
    out = demographics.groupBy("state_code", "state").agg(
        rounded_mean("median_age").alias("median_age"),
        F.sum("total_population").alias("total_population"),
        F.sum("male_population").alias("male_population"),
        F.sum("female_population").alias("female_population"),
        F.sum("foreign_born").alias("foreign_born"),
        rounded_mean("average_household_size").alias("average_household_size"))
    return out.dropna(how="any") if drop_incomplete else out


# Airport columns kept by the dimension; the conflict order follows them.
AIRPORT_ORDER = ["type", "iata_code", "name", "iso_country", "iso_region",
                 "municipality", "gps_code", "coordinates", "elevation_ft"]


def dim_airport(airports: DataFrame) -> DataFrame:
    """One row per ident; among conflicting listings the smallest row wins."""
    kept = airports.select("ident", *AIRPORT_ORDER)
    return dedup_by_key(kept, ["ident"], AIRPORT_ORDER)


def dim_temperature(temperatures: DataFrame) -> DataFrame:
    """Rounded mean temperature and uncertainty per country text."""
    out = temperatures.groupBy("country").agg(
        rounded_mean("average_temperature", input_scale=3).alias("average_temperature"),
        rounded_mean("average_temperature_uncertainty", input_scale=3)
        .alias("average_temperature_uncertainty"))
    out = out.where(F.col("country").isNotNull()
                    & F.col("average_temperature").isNotNull()
                    & F.col("average_temperature_uncertainty").isNotNull())
    return out.select(surrogate_key("country").alias("temperature_id"), "country",
                      "average_temperature", "average_temperature_uncertainty")


def dim_country(countries: DataFrame) -> DataFrame:
    """The residence country code list, unchanged."""
    return countries.select(F.col("country_code").cast("bigint"), F.col("country"))


def bridge_country_temperature(country: DataFrame, temperature: DataFrame) -> DataFrame:
    """Full outer match of country labels with upper-cased temperature countries."""
    c = country.select(F.col("country_code"), F.col("country"))
    t = temperature.select(F.col("temperature_id"), F.col("country").alias("__t_country"),
                           "average_temperature", "average_temperature_uncertainty")
    joined = c.join(t, F.col("country") == F.upper(F.col("__t_country")), "full")
    return joined.select("country_code", "country", "temperature_id",
                         "average_temperature", "average_temperature_uncertainty")


# Reference SQL (DuckDB) for the dimensions; each is a CTE body over the staged CTEs.

DIM_MIGRANT_SQL = f"""
SELECT {surrogate_key_sql('birth_year', 'gender')} AS migrant_id, birth_year, gender
FROM (SELECT DISTINCT biryear AS birth_year, gender FROM staged_arrivals) m
"""

DIM_STATUS_SQL = f"""
SELECT {surrogate_key_sql('arrival_flag', 'departure_flag', 'match_flag')} AS status_flag_id,
       arrival_flag, departure_flag, match_flag
FROM (SELECT DISTINCT entdepa AS arrival_flag, entdepd AS departure_flag,
             matflag AS match_flag FROM staged_arrivals) s
"""

DIM_VISA_SQL = f"""
SELECT {surrogate_key_sql('i94visa', 'visatype', 'visapost')} AS visa_id,
       i94visa, visatype, visapost
FROM (SELECT DISTINCT i94visa, visatype, visapost FROM staged_arrivals) v
"""

DIM_TIME_SQL = """
SELECT arrdate, d AS arrival_date, CAST(day(d) AS INTEGER) AS day,
       CAST(month(d) AS INTEGER) AS month, CAST(year(d) AS INTEGER) AS year,
       CAST(weekofyear(d) AS INTEGER) AS week, CAST(dayofweek(d) + 1 AS INTEGER) AS weekday
FROM (SELECT arrdate, CASE WHEN arrdate BETWEEN -715509 AND 2936549
                           THEN DATE '1960-01-01' + arrdate END AS d
      FROM (SELECT DISTINCT arrdate FROM staged_arrivals) a) t
"""

DIM_STATE_SQL = f"""
SELECT * FROM (
  SELECT state_code, state, {rounded_mean_sql('median_age')} AS median_age,
         CAST(sum(total_population) AS BIGINT) AS total_population,
         CAST(sum(male_population) AS BIGINT) AS male_population,
         CAST(sum(female_population) AS BIGINT) AS female_population,
         CAST(sum(foreign_born) AS BIGINT) AS foreign_born,
         {rounded_mean_sql('average_household_size')} AS average_household_size
  FROM staged_demographics GROUP BY state_code, state) g
WHERE state_code IS NOT NULL AND state IS NOT NULL AND median_age IS NOT NULL
  AND total_population IS NOT NULL AND male_population IS NOT NULL
  AND female_population IS NOT NULL AND foreign_born IS NOT NULL
  AND average_household_size IS NOT NULL
"""

DIM_AIRPORT_SQL = """
SELECT ident, type, iata_code, name, iso_country, iso_region, municipality, gps_code,
       coordinates, elevation_ft
FROM (SELECT *, row_number() OVER (
        PARTITION BY ident
        ORDER BY type NULLS FIRST, iata_code NULLS FIRST, name NULLS FIRST,
                 iso_country NULLS FIRST, iso_region NULLS FIRST, municipality NULLS FIRST,
                 gps_code NULLS FIRST, coordinates NULLS FIRST, elevation_ft NULLS FIRST) AS rn
      FROM staged_airports) r
WHERE rn = 1
"""

DIM_TEMPERATURE_SQL = f"""
SELECT {surrogate_key_sql('country')} AS temperature_id, country, average_temperature,
       average_temperature_uncertainty
FROM (SELECT country,
             {rounded_mean_sql('average_temperature', 3)} AS average_temperature,
             {rounded_mean_sql('average_temperature_uncertainty', 3)}
               AS average_temperature_uncertainty
      FROM staged_temperatures GROUP BY country) g
WHERE country IS NOT NULL AND average_temperature IS NOT NULL
  AND average_temperature_uncertainty IS NOT NULL
"""

DIM_COUNTRY_SQL = "SELECT CAST(country_code AS BIGINT) AS country_code, country FROM residence_countries"

BRIDGE_SQL = """
SELECT c.country_code, c.country, t.temperature_id, t.average_temperature,
       t.average_temperature_uncertainty
FROM dim_country c FULL OUTER JOIN dim_temperature t ON c.country = upper(t.country)
"""

DIMENSION_CTES = [
    ("dim_migrant", DIM_MIGRANT_SQL), ("dim_status", DIM_STATUS_SQL),
    ("dim_visa", DIM_VISA_SQL), ("dim_time", DIM_TIME_SQL), ("dim_state", DIM_STATE_SQL),
    ("dim_airport", DIM_AIRPORT_SQL), ("dim_temperature", DIM_TEMPERATURE_SQL),
    ("dim_country", DIM_COUNTRY_SQL), ("bridge", BRIDGE_SQL),
]
