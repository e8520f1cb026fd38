"""The star schema from source files: delimited extracts and a code-list description.

The folder holds ``arrivals.csv``, ``city_temperatures.csv``, ``airport_codes.csv`` (all
comma-separated), ``city_demographics.csv`` (semicolon-separated) and ``labels.txt``, the
description of the code lists.  Each may be a file or a folder of files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.lookups import sized_broadcast
from starmart.plans.codes import COUNTRY_LIST, code_list_entries, latest_entries
from starmart.plans.star import star_schema_build
from starmart.session import table_path
from starmart.sources.csv import read_csv
from starmart.sources.raw import RAW_SCHEMAS
from starmart.sources.tables import read_table


def description_lines(spark: SparkSession, path: str) -> DataFrame:
    """The numbered lines of a description file, which is read as one small text."""
    lines = F.posexplode(F.split("value", "\r?\n"))
    return spark.read.text(path, wholetext=True).select(lines.alias("at", "line")).select(
        (F.col("at") + 1).cast("bigint").alias("line_no"), "line")


def read_source_file(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A raw input of the star schema, by its table name, from the files in ``folder``.

    The residence countries are the country entries of the description file.
    """
    if name == "residence_countries":
        entries = code_list_entries(description_lines(spark, table_path(folder, "labels.txt")))
        return latest_entries(entries, COUNTRY_LIST, as_int=True).select(
            F.col("code").cast("bigint").alias("country_code"), F.col("label").alias("country"))
    return read_csv(spark, table_path(folder, f"{name}.csv"), RAW_SCHEMAS[name],
                    sep=";" if name == "city_demographics" else ",", multi_line=True)


def described_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Every stored fact row with the attributes that its keys point to; null where a key is.

    Of the airports, which are many, only those that arrivals point to are looked up, so
    that they can be broadcast and the fact needs no shuffle.
    """
    members = {name: read_table(spark, root, name) for name in
               ("airport", "country", "temperature", "migrant", "status", "visa", "time")}
    rows = read_table(spark, root, "immigration")
    ports = sized_broadcast(rows.select("ident").distinct())
    airports = members["airport"].select("ident", F.col("name").alias("airport_name"))
    rows = rows.join(sized_broadcast(airports.join(ports, "ident", "left_semi")), "ident", "left")
    rows = rows.join(members["temperature"].select(
        "temperature_id", F.col("average_temperature").alias("home_temperature")),
        "temperature_id", "left")
    for name, key in (("country", "country_code"), ("migrant", "migrant_id"),
                      ("status", "status_flag_id"), ("visa", "visa_id")):
        rows = rows.join(members[name], key, "left")
    rows = rows.join(members["time"].select("arrdate", "arrival_date"), "arrdate", "left")
    return rows.select("cicid", "airport_name", "country", "home_temperature", "birth_year",
                       "gender", "arrival_flag", "departure_flag", "match_flag", "i94visa",
                       "visatype", "visapost", "state_code", "arrival_date")


def star_from_source_files(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """Build, store and check the star schema below ``root``; its described arrivals."""
    star_schema_build(spark, folder, root, read_source_file)
    return described_arrivals(spark, root)
