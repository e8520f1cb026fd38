"""Staging of the raw inputs and the current version of each arrival.

Staging binds each raw table to a fixed typed schema by column name, turns
NaN into null, drops rows that are missing everywhere and removes exact
repeated rows.  Text is kept byte for byte.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.cleaning import (
    conform,
    dedup_rows,
    dedup_wide_rows,
    drop_empty_rows,
    drop_sparse_columns,
)
from starmart.session import run_dir
from starmart.sources.raw import read_raw
from starmart.sources.tables import read_table, write_table

# Staged arrivals: the raw columns without the sparse occup, entdepu and insnum.
STAGED_ARRIVALS_SCHEMA = (
    "cicid bigint, i94yr int, i94mon int, i94cit int, i94res int, i94port string, "
    "arrdate int, i94mode int, i94addr string, depdate int, i94bir int, i94visa int, "
    "count int, dtadfile string, visapost string, entdepa string, entdepd string, "
    "matflag string, biryear int, dtaddto string, gender string, airline string, "
    "admnum bigint, fltno string, visatype string")

STAGED_TEMPERATURE_SCHEMA = (
    "dt date, average_temperature double, average_temperature_uncertainty double, "
    "city string, country string, latitude string, longitude string")

STAGED_DEMOGRAPHICS_SCHEMA = (
    "city string, state string, median_age double, male_population bigint, "
    "female_population bigint, total_population bigint, number_of_veterans bigint, "
    "foreign_born bigint, average_household_size double, state_code string, "
    "race string, count bigint")

STAGED_AIRPORT_SCHEMA = (
    "ident string, type string, name string, elevation_ft double, continent string, "
    "iso_country string, iso_region string, municipality string, gps_code string, "
    "iata_code string, local_code string, coordinates string")

# Temperature readings kept by staging, both ends inclusive.
TEMPERATURE_FIRST_DAY = "2010-01-01"
TEMPERATURE_LAST_DAY = "2020-01-01"


def stage_arrivals(raw: DataFrame) -> DataFrame:
    """Staged arrivals: typed by name, empty rows and exact repeats removed."""
    return dedup_wide_rows(drop_empty_rows(conform(raw, STAGED_ARRIVALS_SCHEMA)))


def parse_day(text: str) -> F.Column:
    """A ``yyyy-MM-dd`` text as a date; null when it is not a valid date."""
    return F.try_to_date(F.col(text), "yyyy-MM-dd")


def stage_temperatures(raw: DataFrame, first_day: str = TEMPERATURE_FIRST_DAY,
                       last_day: str = TEMPERATURE_LAST_DAY) -> DataFrame:
    """Staged readings of ``first_day`` to ``last_day``, exact repeats removed."""
    # The same range on the text, so the scan can skip what lies outside it.
    near = raw.where(F.col("dt").between(first_day, last_day))
    typed = conform(near.withColumn("dt", parse_day("dt")), STAGED_TEMPERATURE_SCHEMA)
    kept = typed.where(F.col("dt").between(F.lit(first_day).cast("date"),
                                           F.lit(last_day).cast("date")))
    return dedup_rows(drop_empty_rows(kept))


def stage_demographics(raw: DataFrame) -> DataFrame:
    """Staged city demographics: fixed types, exact repeats removed."""
    return dedup_rows(drop_empty_rows(conform(raw, STAGED_DEMOGRAPHICS_SCHEMA)))


def stage_airports(raw: DataFrame) -> DataFrame:
    """Staged airport listings; the text NA stays a value."""
    return dedup_rows(drop_empty_rows(conform(raw, STAGED_AIRPORT_SCHEMA)))


def record_keys(df: DataFrame) -> list[str]:
    """The columns that all versions of a record share.

    That is its cicid, and before it the storage range of the cicid if the rows have one.
    Rows grouped by these keys come out range by range, as they are stored.
    """
    return [name for name in ("cicid_range", "cicid") if name in df.columns]


def version_order(df: DataFrame) -> F.Column:
    """Sort key of arrival record versions: the greatest is the newest.

    Latest ``dtadfile`` (read as yyyyMMdd; unreadable is oldest), then later
    ``i94mon``, then greater ``depdate`` (null lowest), then the remaining
    columns in table order, null lowest, text by code point.
    """
    used = {*record_keys(df), "dtadfile", "i94mon", "depdate"}
    rest = [c for c in df.columns if c not in used]
    return F.struct(
        F.try_to_date(F.col("dtadfile"), "yyyyMMdd").alias("__filed"),
        F.col("i94mon").alias("__mon"),
        F.col("depdate").alias("__dep"),
        *[F.col(c) for c in rest],
        F.col("dtadfile"),
        F.col("i94mon"),
        F.col("depdate"))


def current_arrivals(staged: DataFrame) -> DataFrame:
    """One row per non-null cicid: its newest staged version.

    The newest row is a ``max`` over the version struct, an associative and
    commutative choice: merging months in any order or batching gives the
    same table, and partial aggregation runs before the shuffle by cicid.
    """
    keys = record_keys(staged)
    newest = (staged.where(F.col("cicid").isNotNull())
              .groupBy(*keys)
              .agg(F.max(version_order(staged)).alias("__v")))
    return newest.select(*keys, *[F.col(f"__v.{c}").alias(c)
                                  for c in staged.columns if c not in keys])


def staged_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    return stage_arrivals(read_raw(spark, source_dir, "arrivals"))


def staged_temperatures(spark: SparkSession, source_dir: str) -> DataFrame:
    return stage_temperatures(read_raw(spark, source_dir, "city_temperatures"))


def staged_demographics(spark: SparkSession, source_dir: str) -> DataFrame:
    return stage_demographics(read_raw(spark, source_dir, "city_demographics"))


def staged_airports(spark: SparkSession, source_dir: str) -> DataFrame:
    return stage_airports(read_raw(spark, source_dir, "airport_codes"))


def current_arrivals_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current arrivals computed from the raw extract below ``source_dir``.

    The newest of equal rows is the same row, so repeats need no shuffle of their own, and
    the rows of a cicid meet before any of them is compared.
    """
    typed = typed_arrivals_job(spark, source_dir)
    return current_arrivals(typed.where(F.col("cicid").isNotNull()).repartition("cicid"))


# Reference SQL (DuckDB dialect) over the raw tables, used by the tests to check
# the Spark plans.  Each constant is the body of a common table expression.

STAGED_ARRIVALS_SQL = """
SELECT DISTINCT * FROM (
  SELECT cicid,
         TRY_CAST(trunc(i94yr) AS INTEGER) AS i94yr,
         TRY_CAST(trunc(i94mon) AS INTEGER) AS i94mon,
         TRY_CAST(trunc(i94cit) AS INTEGER) AS i94cit,
         TRY_CAST(trunc(i94res) AS INTEGER) AS i94res,
         i94port,
         TRY_CAST(trunc(arrdate) AS INTEGER) AS arrdate,
         TRY_CAST(trunc(i94mode) AS INTEGER) AS i94mode,
         i94addr,
         TRY_CAST(trunc(depdate) AS INTEGER) AS depdate,
         TRY_CAST(trunc(i94bir) AS INTEGER) AS i94bir,
         TRY_CAST(trunc(i94visa) AS INTEGER) AS i94visa,
         TRY_CAST(trunc("count") AS INTEGER) AS "count",
         dtadfile, visapost, entdepa, entdepd, matflag,
         TRY_CAST(trunc(biryear) AS INTEGER) AS biryear,
         dtaddto, gender, airline,
         TRY_CAST(trunc(admnum) AS BIGINT) AS admnum,
         fltno, visatype
  FROM arrivals) typed
WHERE NOT (cicid IS NULL AND i94yr IS NULL AND i94mon IS NULL AND i94cit IS NULL
       AND i94res IS NULL AND i94port IS NULL AND arrdate IS NULL AND i94mode IS NULL
       AND i94addr IS NULL AND depdate IS NULL AND i94bir IS NULL AND i94visa IS NULL
       AND "count" IS NULL AND dtadfile IS NULL AND visapost IS NULL AND entdepa IS NULL
       AND entdepd IS NULL AND matflag IS NULL AND biryear IS NULL AND dtaddto IS NULL
       AND gender IS NULL AND airline IS NULL AND admnum IS NULL AND fltno IS NULL
       AND visatype IS NULL)
"""

STAGED_TEMPERATURES_SQL = """
SELECT DISTINCT * FROM (
  SELECT CAST(try_strptime(dt, '%Y-%m-%d') AS DATE) AS dt,
         CASE WHEN NOT isnan(average_temperature) THEN average_temperature END
           AS average_temperature,
         CASE WHEN NOT isnan(average_temperature_uncertainty)
              THEN average_temperature_uncertainty END AS average_temperature_uncertainty,
         city, country, latitude, longitude
  FROM city_temperatures) typed
WHERE dt BETWEEN DATE '2010-01-01' AND DATE '2020-01-01'
"""

STAGED_DEMOGRAPHICS_SQL = """
SELECT DISTINCT * FROM (
  SELECT city, state,
         CASE WHEN NOT isnan(median_age) THEN median_age END AS median_age,
         TRY_CAST(trunc(male_population) AS BIGINT) AS male_population,
         TRY_CAST(trunc(female_population) AS BIGINT) AS female_population,
         total_population,
         TRY_CAST(trunc(number_of_veterans) AS BIGINT) AS number_of_veterans,
         TRY_CAST(trunc(foreign_born) AS BIGINT) AS foreign_born,
         CASE WHEN NOT isnan(average_household_size) THEN average_household_size END
           AS average_household_size,
         state_code, race, "count"
  FROM city_demographics) typed
WHERE NOT (city IS NULL AND state IS NULL AND median_age IS NULL
       AND male_population IS NULL AND female_population IS NULL
       AND total_population IS NULL AND number_of_veterans IS NULL
       AND foreign_born IS NULL AND average_household_size IS NULL
       AND state_code IS NULL AND race IS NULL AND "count" IS NULL)
"""

STAGED_AIRPORTS_SQL = """
SELECT DISTINCT * FROM (
  SELECT ident, type, name,
         CASE WHEN NOT isnan(elevation_ft) THEN elevation_ft END AS elevation_ft,
         continent, iso_country, iso_region, municipality, gps_code, iata_code,
         local_code, coordinates
  FROM airport_codes) typed
WHERE NOT (ident IS NULL AND type IS NULL AND name IS NULL AND elevation_ft IS NULL
       AND continent IS NULL AND iso_country IS NULL AND iso_region IS NULL
       AND municipality IS NULL AND gps_code IS NULL AND iata_code IS NULL
       AND local_code IS NULL AND coordinates IS NULL)
"""

# Newest version per cicid; needs staged_arrivals.
CURRENT_ARRIVALS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY cicid
    ORDER BY CAST(try_strptime(dtadfile, '%Y%m%d') AS DATE) DESC NULLS LAST,
             i94mon DESC NULLS LAST, depdate DESC NULLS LAST,
             i94yr DESC NULLS LAST, i94cit DESC NULLS LAST, i94res DESC NULLS LAST,
             i94port DESC NULLS LAST, arrdate DESC NULLS LAST, i94mode DESC NULLS LAST,
             i94addr DESC NULLS LAST, i94bir DESC NULLS LAST, i94visa DESC NULLS LAST,
             "count" DESC NULLS LAST, visapost DESC NULLS LAST, entdepa DESC NULLS LAST,
             entdepd DESC NULLS LAST, matflag DESC NULLS LAST, biryear DESC NULLS LAST,
             dtaddto DESC NULLS LAST, gender DESC NULLS LAST, airline DESC NULLS LAST,
             admnum DESC NULLS LAST, fltno DESC NULLS LAST, visatype DESC NULLS LAST,
             dtadfile DESC NULLS LAST) AS rn
  FROM staged_arrivals WHERE cicid IS NOT NULL) ranked
WHERE rn = 1
"""


def with_staging(select: str, *extra: tuple[str, str]) -> str:
    """A DuckDB query over the raw tables with the staged tables as CTEs."""
    ctes = [("staged_arrivals", STAGED_ARRIVALS_SQL),
            ("staged_temperatures", STAGED_TEMPERATURES_SQL),
            ("staged_demographics", STAGED_DEMOGRAPHICS_SQL),
            ("staged_airports", STAGED_AIRPORTS_SQL),
            ("current_arrivals", CURRENT_ARRIVALS_SQL), *extra]
    body = ",\n".join(f"{name} AS ({sql})" for name, sql in ctes)
    return f"WITH {body}\n{select}"


def _store(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    root = run_dir(spark, name)
    write_table(df, root, name)
    return read_table(spark, root, name)


def arrivals_staging_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage the raw arrivals and store them as table ``staged_arrivals``."""
    return _store(spark, staged_arrivals(spark, source_dir), "staged_arrivals")


def temperature_staging_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage the raw temperature readings and store them as ``staged_temperatures``."""
    return _store(spark, staged_temperatures(spark, source_dir), "staged_temperatures")


def demographics_staging_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage the raw city demographics and store them as ``staged_demographics``."""
    return _store(spark, staged_demographics(spark, source_dir), "staged_demographics")


def airport_staging_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage the raw airport listings and store them as ``staged_airports``."""
    return _store(spark, staged_airports(spark, source_dir), "staged_airports")


ARRIVALS_STAGING_SQL = with_staging("SELECT * FROM staged_arrivals")
TEMPERATURE_STAGING_SQL = with_staging("SELECT * FROM staged_temperatures")
DEMOGRAPHICS_STAGING_SQL = with_staging("SELECT * FROM staged_demographics")
AIRPORT_STAGING_SQL = with_staging("SELECT * FROM staged_airports")
CURRENT_ARRIVALS_TABLE_SQL = with_staging("SELECT * FROM current_arrivals")


def raw_arrivals_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The raw arrivals as stored, read with the declared schema."""
    return read_raw(spark, source_dir, "arrivals")


def typed_arrivals_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The raw arrivals bound by name to the staged schema (casts only)."""
    return conform(read_raw(spark, source_dir, "arrivals"), STAGED_ARRIVALS_SCHEMA)


def arrivals_without_empty_rows_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed arrivals without rows that are missing in every column."""
    return drop_empty_rows(typed_arrivals_job(spark, source_dir))


def arrivals_without_sparse_columns_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The raw arrivals without the columns missing in at least 90 percent of rows.

    The model columns are protected, so only genuinely optional columns go.
    """
    return drop_sparse_columns(read_raw(spark, source_dir, "arrivals"), 90.0,
                               keep=[c.split()[0] for c in STAGED_ARRIVALS_SCHEMA.split(", ")])
