"""The whole star-schema build and the checks over the stored tables.

The build stages the raw inputs once into shared storage, builds the eight
dimensions and the bridge from the stored staged tables, then builds the
fact from the stored dimensions.  Writing each layer before the next cuts
lineage, lets the fact's lookups count their (stored) dimensions cheaply
before broadcasting them, and makes a retry after a lost executor restart
from the last stored layer instead of from the raw files.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from starmart.plans import dimensions as dims
from starmart.plans.fact import fact_immigration, with_star
from starmart.plans.staging import (
    stage_airports,
    stage_arrivals,
    stage_demographics,
    stage_temperatures,
)
from starmart.session import run_dir
from starmart.sources.raw import read_raw
from starmart.sources.tables import read_table, write_table

# Stored tables of the star schema, in build order.
STAR_TABLES = ["migrant", "status", "visa", "state", "time", "airport", "temperature",
               "country", "country_temperature_mapping", "immigration"]

# Staged inputs stored by the build.
STAGED_TABLES = {
    "staged_arrivals": ("arrivals", stage_arrivals),
    "staged_temperatures": ("city_temperatures", stage_temperatures),
    "staged_demographics": ("city_demographics", stage_demographics),
    "staged_airports": ("airport_codes", stage_airports),
}


def run_concurrently(*writes) -> None:
    """Run independent Spark jobs at the same time and wait for all of them.

    Each callable submits its own jobs; Spark schedules jobs from different
    threads side by side, so small writes share the cluster instead of
    running one after another.  The first failure is raised after all finish.
    """
    with ThreadPoolExecutor(max_workers=max(1, len(writes))) as pool:
        futures = [pool.submit(write) for write in writes]
    for future in futures:
        future.result()


class StarBuildError(RuntimeError):
    """Raised when a stored star-schema table fails its non-empty check."""


# Reads a raw input by (session, source folder, table name).
Reader = Callable[[SparkSession, str, str], DataFrame]


def stage_inputs(spark: SparkSession, source_dir: str, root: str,
                 read: Reader = read_raw) -> None:
    """Stage the four raw data inputs and store them below ``root``."""
    def staging(name, raw_name, stage):
        return lambda: write_table(stage(read(spark, source_dir, raw_name)), root, name)
    run_concurrently(*[staging(name, raw_name, stage)
                       for name, (raw_name, stage) in STAGED_TABLES.items()])


def build_dimensions(spark: SparkSession, source_dir: str, root: str,
                     read: Reader = read_raw) -> None:
    """Build and store the eight dimensions and the bridge from staged tables."""
    arrivals = read_table(spark, root, "staged_arrivals")
    demographics = read_table(spark, root, "staged_demographics")
    airports = read_table(spark, root, "staged_airports")
    readings = read_table(spark, root, "staged_temperatures")
    countries = read(spark, source_dir, "residence_countries")
    run_concurrently(
        lambda: write_table(dims.dim_migrant(arrivals), root, "migrant"),
        lambda: write_table(dims.dim_status(arrivals), root, "status"),
        lambda: write_table(dims.dim_visa(arrivals), root, "visa"),
        lambda: write_table(dims.dim_state(demographics), root, "state"),
        lambda: write_table(dims.dim_time(arrivals), root, "time"),
        lambda: write_table(dims.dim_airport(airports), root, "airport"),
        lambda: write_table(dims.dim_temperature(readings), root, "temperature"),
        lambda: write_table(dims.dim_country(countries), root, "country"))
    bridge = dims.bridge_country_temperature(read_table(spark, root, "country"),
                                             read_table(spark, root, "temperature"))
    write_table(bridge, root, "country_temperature_mapping")


def build_fact(spark: SparkSession, root: str) -> None:
    """Build and store the arrivals fact from the stored dimensions."""
    t = {name: read_table(spark, root, name) for name in STAR_TABLES[:-1]}
    fact = fact_immigration(read_table(spark, root, "staged_arrivals"), t["airport"],
                            t["country_temperature_mapping"], t["migrant"], t["status"],
                            t["visa"], t["state"], t["time"])
    write_table(fact, root, "immigration")


def check_non_empty(spark: SparkSession, root: str,
                    tables: list[str] | None = None) -> DataFrame:
    """Row count of each stored table and whether it has rows.

    A table missing from storage reports 0 rows and fails.  The check only
    reports; it never stops anything.
    """
    parts = []
    for name in tables or STAR_TABLES:
        try:
            counted = read_table(spark, root, name).agg(F.count(F.lit(1)).alias("row_count"))
        except AnalysisException:
            counted = spark.range(1).select(F.lit(0).cast("bigint").alias("row_count"))
        parts.append(counted.select(F.lit(name).alias("table_name"), "row_count"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.select("table_name", "row_count", (F.col("row_count") > 0).alias("passed"))


def star_schema_build(spark: SparkSession, source_dir: str, root: str,
                      read: Reader = read_raw) -> DataFrame:
    """Stage, build and store all ten tables below ``root``, then check them.

    ``read`` reads the raw inputs; by default they are Parquet files.

    Dimensions are written before the fact, so a failed run can be rerun
    safely; every table replaces its earlier version.  Raises
    :class:`StarBuildError` when a stored table has no rows.
    """
    stage_inputs(spark, source_dir, root, read)
    build_dimensions(spark, source_dir, root, read)
    build_fact(spark, root)
    checks = check_non_empty(spark, root)
    rows = checks.collect()
    failed = [r["table_name"] for r in rows if not r["passed"]]
    if failed:
        raise StarBuildError(f"empty star-schema tables: {', '.join(failed)}")
    return spark.createDataFrame(rows, "table_name string, row_count bigint, passed boolean")


def built_star(spark: SparkSession, source_dir: str) -> str:
    """Build the star schema from ``source_dir`` into a new shared folder."""
    root = run_dir(spark, "star")
    star_schema_build(spark, source_dir, root)
    return root


def star_schema_build_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whole build from the raw tables below ``source_dir``; the check rows."""
    root = run_dir(spark, "star")
    return star_schema_build(spark, source_dir, root)


def _build_one(spark: SparkSession, source_dir: str, name: str, build) -> DataFrame:
    root = run_dir(spark, name)
    write_table(build(), root, name)
    return read_table(spark, root, name)


def dim_migrant_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and store the migrant dimension from the raw arrivals."""
    arrivals = stage_arrivals(read_raw(spark, source_dir, "arrivals"))
    return _build_one(spark, source_dir, "migrant", lambda: dims.dim_migrant(arrivals))


def dim_status_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and store the status dimension from the raw arrivals."""
    arrivals = stage_arrivals(read_raw(spark, source_dir, "arrivals"))
    return _build_one(spark, source_dir, "status", lambda: dims.dim_status(arrivals))


def dim_visa_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and store the visa dimension from the raw arrivals."""
    arrivals = stage_arrivals(read_raw(spark, source_dir, "arrivals"))
    return _build_one(spark, source_dir, "visa", lambda: dims.dim_visa(arrivals))


def dim_time_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and store the time dimension from the raw arrivals."""
    arrivals = stage_arrivals(read_raw(spark, source_dir, "arrivals"))
    return _build_one(spark, source_dir, "time", lambda: dims.dim_time(arrivals))


def dim_state_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and store the state dimension from the raw city demographics."""
    demographics = stage_demographics(read_raw(spark, source_dir, "city_demographics"))
    return _build_one(spark, source_dir, "state", lambda: dims.dim_state(demographics))


def dim_airport_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and store the airport dimension from the raw airport listings."""
    airports = stage_airports(read_raw(spark, source_dir, "airport_codes"))
    return _build_one(spark, source_dir, "airport", lambda: dims.dim_airport(airports))


def dim_temperature_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and store the temperature dimension from the raw readings."""
    readings = stage_temperatures(read_raw(spark, source_dir, "city_temperatures"))
    return _build_one(spark, source_dir, "temperature",
                      lambda: dims.dim_temperature(readings))


def dim_country_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the residence country code list as the country dimension."""
    countries = read_raw(spark, source_dir, "residence_countries")
    return _build_one(spark, source_dir, "country", lambda: dims.dim_country(countries))


def bridge_country_temperature_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and store the country-temperature bridge from the raw inputs."""
    root = run_dir(spark, "bridge")
    readings = stage_temperatures(read_raw(spark, source_dir, "city_temperatures"))
    write_table(dims.dim_temperature(readings), root, "temperature")
    write_table(dims.dim_country(read_raw(spark, source_dir, "residence_countries")),
                root, "country")
    bridge = dims.bridge_country_temperature(read_table(spark, root, "country"),
                                             read_table(spark, root, "temperature"))
    write_table(bridge, root, "country_temperature_mapping")
    return read_table(spark, root, "country_temperature_mapping")


def fact_immigration_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage, build the dimensions, then build and store the arrivals fact."""
    root = run_dir(spark, "fact")
    stage_inputs(spark, source_dir, root)
    build_dimensions(spark, source_dir, root)
    build_fact(spark, root)
    return read_table(spark, root, "immigration")


# Reference SQL (DuckDB) of each stored table, over the raw tables.
MIGRANT_TABLE_SQL = with_star("SELECT * FROM dim_migrant")
STATUS_TABLE_SQL = with_star("SELECT * FROM dim_status")
VISA_TABLE_SQL = with_star("SELECT * FROM dim_visa")
STATE_TABLE_SQL = with_star("SELECT * FROM dim_state")
TIME_TABLE_SQL = with_star("SELECT * FROM dim_time")
AIRPORT_TABLE_SQL = with_star("SELECT * FROM dim_airport")
TEMPERATURE_TABLE_SQL = with_star("SELECT * FROM dim_temperature")
COUNTRY_TABLE_SQL = with_star("SELECT * FROM dim_country")
BRIDGE_TABLE_SQL = with_star("SELECT * FROM bridge")
FACT_TABLE_SQL = with_star("SELECT * FROM fact")


def _stored_schema(spark: SparkSession, root: str, name: str):
    try:
        return read_table(spark, root, name).schema
    except AnalysisException:
        return None


def check_columns(spark: SparkSession, root: str) -> DataFrame:
    """Compare each stored table's columns, order and types with the expected ones.

    One row per table and column that is expected or stored; a column passes
    when its position and type agree on both sides.  Only schemas (Parquet
    footers) are read.
    """
    rows = []
    for table in STAR_TABLES:
        expected = {name: (i + 1, kind) for i, (name, kind) in
                    enumerate(dims.STAR_COLUMNS[table])}
        schema = _stored_schema(spark, root, table)
        stored = {} if schema is None else {
            f.name: (i + 1, f.dataType.simpleString()) for i, f in enumerate(schema.fields)}
        names = list(expected) + [n for n in stored if n not in expected]
        for name in names:
            e_pos, e_type = expected.get(name, (None, None))
            s_pos, s_type = stored.get(name, (None, None))
            rows.append((table, name, e_pos, s_pos, e_type, s_type,
                         e_pos is not None and e_pos == s_pos and e_type == s_type))
    return spark.createDataFrame(rows, "table_name string, column_name string, "
                                 "expected_position int, stored_position int, "
                                 "expected_type string, stored_type string, passed boolean")


def check_primary_keys(spark: SparkSession, root: str) -> DataFrame:
    """Null and repeated primary keys of every stored table with a declared key.

    Each key is counted with one aggregate over its distinct key values, so
    repeated keys are found without collecting any key.
    """
    parts = []
    for table, key in dims.PRIMARY_KEYS.items():
        df = read_table(spark, root, table)
        per_key = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("__n"))
        keyed = per_key.agg(
            F.coalesce(F.sum("__n"), F.lit(0)).alias("__keyed"),
            F.count(F.lit(1)).alias("__distinct"),
            F.count_if(F.col("__n") > 1).alias("repeated_keys"))
        totals = df.agg(F.count(F.lit(1)).alias("row_count"),
                        F.count_if(F.col(key).isNull()).alias("null_keys"))
        parts.append(totals.crossJoin(keyed).select(
            F.lit(table).alias("table_name"), F.lit(key).alias("key_column"),
            F.col("row_count").cast("bigint"), F.col("null_keys").cast("bigint"),
            F.col("repeated_keys").cast("bigint"),
            (F.col("__keyed") - F.col("__distinct")).cast("bigint").alias("extra_rows")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.withColumn("passed", (F.col("null_keys") == 0) & (F.col("extra_rows") == 0))


# Foreign keys of the fact: (key, target table, target column, source column).
FOREIGN_KEYS = [
    ("ident", "airport", "ident", "i94port"),
    ("country_code", "country", "country_code", "i94res"),
    ("temperature_id", "temperature", "temperature_id", "i94res"),
    ("migrant_id", "migrant", "migrant_id", None),
    ("status_flag_id", "status", "status_flag_id", None),
    ("visa_id", "visa", "visa_id", None),
    ("state_code", "state", "state_code", "i94addr"),
    ("arrdate", "time", "arrdate", "arrdate"),
]


def check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    """Unresolved lookups and orphan keys of every foreign key of the stored fact.

    The fact is first reduced to its distinct key values with their row
    counts, so the orphan test is a join of key sets, not of fact rows.
    """
    fact = read_table(spark, root, "immigration")
    counts, orphans = [], []
    for key, target, column, source in FOREIGN_KEYS:
        unresolved = F.col(key).isNull() & (F.col(source).isNotNull() if source else F.lit(True))
        counts.append(F.struct(
            F.lit(key).alias("foreign_key"), F.lit(target).alias("target_table"),
            F.count(F.lit(1)).alias("fact_rows"), F.count_if(F.col(key).isNull()).alias("null_keys"),
            F.count_if(unresolved).alias("unresolved")))
        per_key = fact.where(F.col(key).isNotNull()).groupBy(key).agg(
            F.count(F.lit(1)).alias("__n"))
        targets = read_table(spark, root, target).select(F.col(column).alias(key)).distinct()
        orphans.append(per_key.join(targets, key, "left_anti").agg(
            F.lit(key).alias("foreign_key"),
            F.coalesce(F.sum("__n"), F.lit(0)).cast("bigint").alias("orphan_rows")))
    # All null counts come from one pass over the fact.
    counted = fact.agg(F.array(*counts).alias("counts")).select(F.inline("counts"))
    out = counted.join(reduce(DataFrame.unionByName, orphans), "foreign_key")
    return out.withColumn("passed", F.col("orphan_rows") == 0)


def check_source_counts(spark: SparkSession, root: str) -> DataFrame:
    """Stored fact rows against staged arrival rows that carry a cicid."""
    source = read_table(spark, root, "staged_arrivals").where(F.col("cicid").isNotNull()) \
        .agg(F.count(F.lit(1)).cast("bigint").alias("source_rows"))
    fact = read_table(spark, root, "immigration").agg(
        F.count(F.lit(1)).cast("bigint").alias("fact_rows"))
    out = source.crossJoin(fact)
    difference = F.col("fact_rows") - F.col("source_rows")
    return out.select("source_rows", "fact_rows", difference.alias("difference"),
                      (difference == 0).alias("passed"))


def check_non_empty_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return check_non_empty(spark, built_star(spark, source_dir))


def check_columns_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return check_columns(spark, built_star(spark, source_dir))


def check_primary_keys_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return check_primary_keys(spark, built_star(spark, source_dir))


def check_foreign_keys_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return check_foreign_keys(spark, built_star(spark, source_dir))


def check_source_counts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return check_source_counts(spark, built_star(spark, source_dir))
