"""Declared schemas of the raw inputs and a reader that applies them.

Raw tables are read with a declared schema rather than an inferred one, so a
stray file with different types fails loudly instead of changing the plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starmart.session import table_path

RAW_SCHEMAS: dict[str, str] = {
    # One row per arrival record of a monthly extract.
    "arrivals": (
        "cicid bigint, i94yr double, i94mon double, i94cit double, i94res double, "
        "i94port string, arrdate double, i94mode double, i94addr string, "
        "depdate double, i94bir double, i94visa double, count double, "
        "dtadfile string, visapost string, occup string, entdepa string, "
        "entdepd string, entdepu string, matflag string, biryear double, "
        "dtaddto string, gender string, insnum string, airline string, "
        "admnum double, fltno string, visatype string"),
    # One row per city and month.
    "city_temperatures": (
        "dt string, average_temperature double, average_temperature_uncertainty double, "
        "city string, country string, latitude string, longitude string"),
    # One row per city and race group.
    "city_demographics": (
        "city string, state string, median_age double, male_population double, "
        "female_population double, total_population bigint, number_of_veterans double, "
        "foreign_born double, average_household_size double, state_code string, "
        "race string, count bigint"),
    # One row per airport listing.
    "airport_codes": (
        "ident string, type string, name string, elevation_ft double, continent string, "
        "iso_country string, iso_region string, municipality string, gps_code string, "
        "iata_code string, local_code string, coordinates string"),
    # Residence country code list.
    "residence_countries": "country_code bigint, country string",
    # Raw lines of the code-list description file.
    "label_lines": "line_no bigint, line string",
}

RAW_TABLES = tuple(RAW_SCHEMAS)

# The four data inputs that the profiling jobs describe.
PROFILED_TABLES = ("arrivals", "city_temperatures", "city_demographics", "airport_codes")


def raw_schema(name: str) -> StructType:
    """The declared schema of raw table ``name``."""
    return StructType.fromDDL(RAW_SCHEMAS[name])


def read_raw(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read raw table ``name`` stored as Parquet below ``source_dir``."""
    path = table_path(source_dir, f"{name}.parquet")
    return spark.read.schema(raw_schema(name)).parquet(path)
