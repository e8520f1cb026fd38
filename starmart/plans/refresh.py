"""Incremental loads: the current-arrivals table and the monthly star refresh.

Both are built to be rerun safely.  The current table is stored by cicid
range, and a merge rewrites only the ranges its rows fall in.  Extracts that follow one
another are added beside the table and merged when it is next read, so that ranges are not
rewritten for each of them.  The monthly
refresh appends only unseen dimension
members (their hashed ids never change) and replaces exactly the folder of one
fact month.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.lookups import null_safe_match
from starmart.plans import dimensions as dims
from starmart.plans.fact import FACT_COLUMNS, fact_immigration
from starmart.plans.staging import current_arrivals, stage_arrivals
from starmart.plans.star import STAGED_TABLES, run_concurrently
from starmart.session import run_dir, table_path
from starmart.sources.raw import read_raw
from starmart.sources.tables import append_table, read_table, stored_or_none, write_table


# Width of one cicid range partition of the stored current table.
CICID_RANGE_WIDTH = 1_000_000


def merge_into_current(spark: SparkSession, batch: DataFrame, root: str,
                       range_width: int = CICID_RANGE_WIDTH) -> None:
    """Merge staged ``batch`` rows into the current table stored below ``root``."""
    merge_by_range(spark, batch, root, "current", current_arrivals, range_width)


def merge_by_range(spark: SparkSession, batch: DataFrame, root: str, name: str,
                   combine: Callable[[DataFrame], DataFrame],
                   range_width: int = CICID_RANGE_WIDTH) -> None:
    """Merge ``batch`` into table ``name``, which holds ``combine`` of all rows merged so far.

    The table is partitioned by cicid range.  Only the ranges holding a cicid
    of the batch are read, merged and replaced; the others are not touched.
    Merged ranges are first stored in full as ``<name>_merge``, and a row in
    ``<name>_pending`` says that they are to replace the old ones.  A merge that
    stops while replacing is finished from there before the next one starts, so
    running it again loses nothing.  The first merge has nothing to replace, so it
    stores its rows in the table at once.
    """
    _finish_merge(spark, root, name)
    bucket = F.floor(F.col("cicid") / range_width).cast("bigint")
    rows = batch.where(F.col("cicid").isNotNull())
    stored = stored_or_none(spark, root, name)
    if stored is not None:
        touched = rows.select(bucket.alias("cicid_range")).distinct()
        affected = stored.join(touched, "cicid_range", "left_semi")
        rows = affected.select(*rows.columns).unionByName(rows)
    # Sorted by cicid among the tasks, the rows need no further shuffle, neither to be
    # combined nor to be stored in few files per range.  With their range among the keys they
    # are combined in the order in which they are stored, so no task sorts them twice.
    merged = combine(rows.repartitionByRange("cicid").withColumn("cicid_range", bucket))
    if stored is None:
        write_table(merged, root, name, partition_by=("cicid_range",))
        return
    write_table(merged, root, f"{name}_merge", partition_by=("cicid_range",))
    write_table(spark.range(1), root, f"{name}_pending")
    _finish_merge(spark, root, name)


def _finish_merge(spark: SparkSession, root: str, name: str) -> None:
    """Replace the ranges of a merge that is stored but not yet in table ``name``."""
    pending = stored_or_none(spark, root, f"{name}_pending")
    if pending is None or pending.isEmpty():
        return
    merged = read_table(spark, root, f"{name}_merge")
    if not merged.isEmpty():
        write_table(merged, root, name, partition_by=("cicid_range",), replace_partitions=True)
    write_table(spark.range(0), root, f"{name}_pending")


def add_rows(batch: DataFrame, root: str, name: str) -> None:
    """Store ``batch`` beside table ``name``; ``merge_added`` merges it.

    This costs as much as the batch is long, however long the table is.  A batch that is
    added again after a stop changes nothing, since merging its rows twice doesn't.
    """
    append_table(batch.where(F.col("cicid").isNotNull()), root, f"{name}_added")


def merge_added(spark: SparkSession, root: str, name: str,
                combine: Callable[[DataFrame], DataFrame]) -> None:
    """Merge all rows added since the last merge into table ``name``."""
    added = stored_or_none(spark, root, f"{name}_added")
    if added is None or added.isEmpty():
        return
    merge_by_range(spark, added, root, name, combine)
    write_table(spark.createDataFrame([], added.schema), root, f"{name}_added")


def read_current(spark: SparkSession, root: str, columns: list[str]) -> DataFrame:
    """The current table, with all rows added so far, without its storage-only range column."""
    merge_added(spark, root, "current", current_arrivals)
    return read_table(spark, root, "current").select(*columns)


def upsert_months(spark: SparkSession, staged: DataFrame, root: str,
                  months: list[int | None]) -> DataFrame:
    """Load ``staged`` into the current table one extract month at a time."""
    for month in months:
        add_rows(staged.where(F.col("i94mon").eqNullSafe(month)), root, "current")
    return read_current(spark, root, staged.columns)


def extract_months(staged: DataFrame) -> list[int | None]:
    """The distinct extract months present, ascending, null first (a handful of values)."""
    return [row[0] for row in staged.select("i94mon").distinct().orderBy("i94mon").collect()]


def arrivals_upsert_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge every extract month of the raw arrivals into a stored current table."""
    root = run_dir(spark, "upsert")
    staged = stage_arrivals(read_raw(spark, source_dir, "arrivals"))
    write_table(staged, root, "staged_arrivals")
    stored = read_table(spark, root, "staged_arrivals")
    return upsert_months(spark, stored, root, extract_months(stored))


def append_new_members(spark: SparkSession, members: DataFrame, root: str, name: str,
                       keys: list[str]) -> None:
    """Append to stored table ``name`` the members whose natural key is new."""
    stored = stored_or_none(spark, root, name)
    if stored is None:
        write_table(members, root, name)
        return
    known = stored.select(*[F.col(k).alias(f"__k_{k}") for k in keys])
    fresh = members.join(known, null_safe_match([(k, f"__k_{k}") for k in keys]), "left_anti")
    append_table(fresh, root, name)


def month_attributes(staged: DataFrame) -> DataFrame:
    """What a month's load has to know of its arrivals, found in one pass over them.

    These are the distinct attributes of its migrants, statuses and visas, its arrival days
    and its ports.  ``of_migrant`` and so on tell what a row belongs to; its other columns
    are null.
    """
    found = {name: [src for _, src in pairs] for name, pairs in dims.MEMBER_KEYS.items()}
    found |= {"time": ["arrdate"], "port": ["i94port"]}
    columns = [column for group in found.values() for column in group]
    return staged.groupingSets([*found.values()], *columns).agg(
        *[(F.grouping(group[0]) == 0).alias(f"of_{name}") for name, group in found.items()])


def refresh_month(spark: SparkSession, source_dir: str, root: str, month: int) -> None:
    """Load extract month ``month`` into the star schema stored below ``root``.

    Stages that month, appends unseen migrant, status, visa and time members,
    rebuilds the other dimensions and the bridge in full, then replaces the
    fact partition of that month.  Dimensions are written before the fact.
    """
    raw = read_raw(spark, source_dir, "arrivals").where(F.col("i94mon") == float(month))
    write_table(stage_arrivals(raw), root, f"staged_month/i94mon={month}")
    staged = read_table(spark, root, f"staged_month/i94mon={month}")
    write_table(month_attributes(staged), root, "month_attributes")
    attributes = read_table(spark, root, "month_attributes")

    def members(name):
        keys = [dst for dst, _ in dims.MEMBER_KEYS[name]]
        return lambda: append_new_members(
            spark, dims.attribute_dimension(attributes.where(f"of_{name}"), name), root, name, keys)

    def restage(name, raw_name, stage):
        return lambda: write_table(stage(read_raw(spark, source_dir, raw_name)), root, name)

    run_concurrently(
        *[members(name) for name in ("migrant", "status", "visa")],
        lambda: append_new_members(spark, dims.dim_time(attributes.where("of_time")), root,
                                   "time", ["arrdate"]),
        *[restage(name, raw_name, stage) for name, (raw_name, stage) in STAGED_TABLES.items()
          if name != "staged_arrivals"])
    _rebuild_reference_dimensions(spark, source_dir, root)
    t = {name: read_table(spark, root, name) for name in
         ("airport", "country_temperature_mapping", "migrant", "status", "visa", "state", "time")}
    fact = fact_immigration(staged, t["airport"], t["country_temperature_mapping"],
                            t["migrant"], t["status"], t["visa"], t["state"], t["time"],
                            ports=attributes.where("of_port").select("i94port"))
    # The month's own folder, so a month that has become empty loses its old rows.
    write_table(fact, root, f"immigration/i94mon={month}")


def _rebuild_reference_dimensions(spark: SparkSession, source_dir: str, root: str) -> None:
    demographics = read_table(spark, root, "staged_demographics")
    airports = read_table(spark, root, "staged_airports")
    readings = read_table(spark, root, "staged_temperatures")
    countries = read_raw(spark, source_dir, "residence_countries")
    run_concurrently(
        lambda: write_table(dims.dim_state(demographics), root, "state"),
        lambda: write_table(dims.dim_airport(airports), root, "airport"),
        lambda: write_table(dims.dim_temperature(readings), root, "temperature"),
        lambda: write_table(dims.dim_country(countries), root, "country"))
    bridge = dims.bridge_country_temperature(read_table(spark, root, "country"),
                                             read_table(spark, root, "temperature"))
    write_table(bridge, root, "country_temperature_mapping")


def stored_fact(spark: SparkSession, root: str) -> DataFrame:
    """The stored fact without its storage-only partition column."""
    return read_table(spark, root, "immigration").select(*FACT_COLUMNS)


def monthly_refresh_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load months 1 to 12 in order, then month 12 again; the stored fact."""
    root = run_dir(spark, "refresh")
    for month in [*range(1, 13), 12]:
        refresh_month(spark, source_dir, root, month)
    return stored_fact(spark, root)

