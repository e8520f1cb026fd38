"""The arrivals fact: one row per staged arrival with a cicid, eight keys resolved."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.lookups import lookup, null_safe_match, sized_broadcast
from starmart.plans.dimensions import DIMENSION_CTES, MEMBER_IDS, MEMBER_KEYS, STAR_COLUMNS
from starmart.plans.staging import with_staging

FACT_COLUMNS = [c for c, _ in STAR_COLUMNS["immigration"]]


def fact_immigration(staged: DataFrame, airport: DataFrame, bridge: DataFrame,
                     migrant: DataFrame, status: DataFrame, visa: DataFrame,
                     state: DataFrame, time: DataFrame,
                     ports: DataFrame | None = None) -> DataFrame:
    """Resolve the foreign keys of every staged arrival that has a cicid.

    Each lookup is a left join, so an arrival without a member keeps a null
    key and is never dropped.  Bridge rows sharing a country code multiply the
    arrival, one row per matching temperature.  Dimensions proven small are
    broadcast, so the fact streams through the joins without a shuffle.  ``ports``
    are the distinct ``i94port`` of the arrivals, if they are stored already.
    """
    facts = staged.where(F.col("cicid").isNotNull()).select(
        "cicid", "i94res", "depdate", "i94mode", "i94port", "i94cit", "i94addr",
        "airline", "fltno", "arrdate", "biryear", "gender", "entdepa", "entdepd",
        "matflag", "i94visa", "visatype", "visapost")

    # The airport listing grows with the data; only idents that equal some
    # port can match, and ports are a short code list, so the lookup side is
    # first cut down to them and stays small enough to broadcast.
    if ports is None:
        ports = facts.select("i94port").distinct()
    ports = sized_broadcast(ports.select(F.col("i94port").alias("__port")))
    idents = airport.select(F.col("ident")).join(
        ports, F.col("ident") == F.col("__port"), "left_semi")
    facts = lookup(facts, idents, F.col("i94port") == F.col("ident"))

    codes = bridge.where(F.col("country_code").isNotNull()).select(
        "country_code", "temperature_id")
    facts = lookup(facts, codes, F.col("i94res") == F.col("country_code"))

    for name, members in (("migrant", migrant), ("status", status), ("visa", visa)):
        pairs = MEMBER_KEYS[name]
        renamed = members.select(F.col(MEMBER_IDS[name]),
                                 *[F.col(dst).alias(f"__{name}_{dst}") for dst, _ in pairs])
        condition = null_safe_match([(src, f"__{name}_{dst}") for dst, src in pairs])
        facts = lookup(facts, renamed, condition)

    codes = state.select("state_code").distinct()
    facts = lookup(facts, codes, F.col("i94addr") == F.col("state_code"))

    days = time.select(F.col("arrdate").alias("__time_arrdate"))
    facts = lookup(facts, days, F.col("arrdate") == F.col("__time_arrdate"))
    facts = facts.drop("arrdate").withColumnRenamed("__time_arrdate", "arrdate")
    return facts.select(*FACT_COLUMNS)


# Reference SQL (DuckDB) for the fact; a CTE body over the dimension CTEs.
FACT_IMMIGRATION_SQL = """
SELECT a.cicid, a.i94res, a.depdate, a.i94mode, a.i94port, a.i94cit, a.i94addr,
       a.airline, a.fltno, ap.ident, b.country_code, b.temperature_id, m.migrant_id,
       s.status_flag_id, v.visa_id, st.state_code, tm.arrdate
FROM staged_arrivals a
LEFT JOIN dim_airport ap ON a.i94port = ap.ident
LEFT JOIN (SELECT country_code, temperature_id FROM bridge WHERE country_code IS NOT NULL) b
  ON a.i94res = b.country_code
LEFT JOIN dim_migrant m
  ON a.biryear IS NOT DISTINCT FROM m.birth_year AND a.gender IS NOT DISTINCT FROM m.gender
LEFT JOIN dim_status s
  ON a.entdepa IS NOT DISTINCT FROM s.arrival_flag
 AND a.entdepd IS NOT DISTINCT FROM s.departure_flag
 AND a.matflag IS NOT DISTINCT FROM s.match_flag
LEFT JOIN dim_visa v
  ON a.i94visa IS NOT DISTINCT FROM v.i94visa AND a.visatype IS NOT DISTINCT FROM v.visatype
 AND a.visapost IS NOT DISTINCT FROM v.visapost
LEFT JOIN (SELECT DISTINCT state_code FROM dim_state) st ON a.i94addr = st.state_code
LEFT JOIN dim_time tm ON a.arrdate = tm.arrdate
WHERE a.cicid IS NOT NULL
"""


def with_star(select: str, *extra: tuple[str, str]) -> str:
    """A DuckDB query over the raw tables with staging, dimensions and fact as CTEs."""
    return with_staging(select, *DIMENSION_CTES, ("fact", FACT_IMMIGRATION_SQL), *extra)
