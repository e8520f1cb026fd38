"""Reports that relate arrivals to their destination state.

These read the stored fact and dimensions.  The fact is aggregated to one
row per key before it meets a dimension, so the joins handle a few hundred
rows however large the fact grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.rounding import rounded_mean, rounded_mean_sql
from starmart.operators.lookups import sized_broadcast
from starmart.plans.dimensions import dim_state
from starmart.plans.fact import with_star
from starmart.plans.staging import (
    current_arrivals,
    stage_arrivals,
    stage_demographics,
)
from starmart.plans.star import built_star
from starmart.sources.raw import read_raw
from starmart.sources.tables import read_table


def arrivals_by_state(fact: DataFrame, state: DataFrame, k: int | None = None) -> DataFrame:
    """Arrivals per destination state beside its foreign-born population.

    Each fact row meets the state rows with its state code.  total_migrants
    counts the fact rows that have a migrant id; foreign_born is the state's
    figure (the largest when a name carries several).  States that are null
    or the text ``None`` are left out.  Ordered by total_migrants descending,
    then state; ``k`` keeps the first k rows.
    """
    per_code = fact.groupBy("state_code").agg(F.count("migrant_id").alias("__n"))
    states = state.select("state_code", "state", "foreign_born")
    joined = per_code.join(sized_broadcast(states), "state_code")
    out = (joined.groupBy("state")
           .agg(F.max("foreign_born").alias("foreign_born"),
                F.sum("__n").alias("total_migrants"))
           .where(F.col("state").isNotNull() & (F.col("state") != "None"))
           .orderBy(F.desc("total_migrants"), F.asc("state")))
    out = out.select("state", F.col("foreign_born").cast("bigint"),
                     F.col("total_migrants").cast("bigint"))
    return out.limit(k) if k is not None else out


def arrivals_by_state_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the star schema from ``source_dir`` and rank states by arrivals."""
    root = built_star(spark, source_dir)
    return arrivals_by_state(read_table(spark, root, "immigration"),
                             read_table(spark, root, "state"))


def arrivals_with_state(fact: DataFrame, state: DataFrame) -> DataFrame:
    """Every fact row with the figures of its destination state; null where it has none."""
    figures = [name for name in state.columns if name != "state_code"]
    return fact.join(sized_broadcast(state), "state_code", "left").select(*fact.columns, *figures)


def arrivals_with_state_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the star schema from ``source_dir`` and describe each arrival's destination."""
    root = built_star(spark, source_dir)
    return arrivals_with_state(read_table(spark, root, "immigration"),
                               read_table(spark, root, "state"))


def top_states_job(spark: SparkSession, source_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` states with the most arrivals (five, as the original report showed)."""
    root = built_star(spark, source_dir)
    return arrivals_by_state(read_table(spark, root, "immigration"),
                             read_table(spark, root, "state"), k=k)


def climate_by_destination(fact: DataFrame, temperature: DataFrame,
                           state: DataFrame) -> DataFrame:
    """Per state: arrivals, those with a home temperature, its mean, foreign-born share.

    The fact is first reduced to counts per (state_code, temperature_id).
    """
    per_key = fact.groupBy("state_code", "temperature_id").agg(F.count(F.lit(1)).alias("__n"))
    temps = temperature.select("temperature_id", "average_temperature")
    with_temp = per_key.join(sized_broadcast(temps), "temperature_id", "left")
    has_temp = F.col("temperature_id").isNotNull()
    per_state = with_temp.groupBy("state_code").agg(
        F.sum("__n").alias("arrivals"),
        F.sum(F.when(has_temp, F.col("__n")).otherwise(0)).alias("with_home_temperature"),
        F.sum(F.when(has_temp, F.col("__n") * F.col("average_temperature")))
        .alias("__temp_sum"))
    states = state.select("state_code", "state", "foreign_born", "total_population")
    out = states.join(per_state, "state_code", "left")
    return out.select(
        "state_code", "state",
        F.coalesce(F.col("arrivals"), F.lit(0)).cast("bigint").alias("arrivals"),
        F.coalesce(F.col("with_home_temperature"), F.lit(0)).cast("bigint")
        .alias("with_home_temperature"),
        F.try_divide(F.col("__temp_sum"), F.col("with_home_temperature").cast("double"))
        .alias("mean_home_temperature"),
        F.when(F.col("total_population") != 0,
               F.col("foreign_born").cast("double") / F.col("total_population"))
        .alias("foreign_born_share"))


def climate_by_destination_job(spark: SparkSession, source_dir: str) -> DataFrame:
    root = built_star(spark, source_dir)
    return climate_by_destination(read_table(spark, root, "immigration"),
                                  read_table(spark, root, "temperature"),
                                  read_table(spark, root, "state"))


def climate_state_affinity(fact: DataFrame, temperature: DataFrame) -> DataFrame:
    """How much more often than by chance travellers from a climate choose a state.

    Home countries fall in bands of five degrees of their mean temperature.  For
    each band and state, ``expected`` is the arrivals that the totals of both would
    give if they were independent, and ``affinity`` the arrivals divided by it.
    The fact is first reduced to counts per state and temperature.
    """
    counted = fact.where(F.col("temperature_id").isNotNull() & F.col("state_code").isNotNull()) \
        .groupBy("state_code", "temperature_id").agg(F.count(F.lit(1)).alias("n"))
    band = (F.floor(F.col("average_temperature") / 5) * 5).cast("int").alias("band_start")
    bands = temperature.select("temperature_id", band)
    pairs = counted.join(bands, "temperature_id").groupBy("state_code", "band_start").agg(
        F.sum("n").alias("n"))
    # One row per state, holding its bands; then one row with the totals of all bands.
    states = pairs.groupBy("state_code").agg(
        F.sum("n").alias("state_n"), F.map_from_entries(F.collect_list(
            F.struct("band_start", "n"))).alias("by_band"))
    per_band = pairs.groupBy("band_start").agg(F.sum("n").alias("band_n"))
    totals = per_band.agg(F.sum("band_n").alias("all_n"),
                          F.collect_list(F.struct("band_start", "band_n")).alias("bands"))
    every = states.crossJoin(F.broadcast(totals)).select(
        "state_code", "state_n", "all_n", "by_band", F.inline("bands"))
    arrivals = F.coalesce(F.try_element_at("by_band", F.col("band_start")), F.lit(0))
    expected = F.col("band_n").cast("double") * F.col("state_n") / F.col("all_n")
    return every.select("band_start", "state_code", arrivals.cast("bigint").alias("arrivals"),
                        expected.alias("expected"), (arrivals / expected).alias("affinity"))


def climate_state_affinity_job(spark: SparkSession, source_dir: str) -> DataFrame:
    root = built_star(spark, source_dir)
    return climate_state_affinity(read_table(spark, root, "immigration"),
                                  read_table(spark, root, "temperature"))


def pearson(df: DataFrame, x: str, y: str) -> DataFrame:
    """Rows with both values, and their Pearson correlation.

    Null when fewer than two rows or either column is constant over them.
    """
    both = df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    stats = both.agg(F.count(F.lit(1)).alias("states"),
                     F.covar_samp(x, y).alias("__cov"),
                     F.stddev_samp(x).alias("__sx"), F.stddev_samp(y).alias("__sy"),
                     F.min(x).alias("__x0"), F.max(x).alias("__x1"),
                     F.min(y).alias("__y0"), F.max(y).alias("__y1"))
    varying = (F.col("states") >= 2) & (F.col("__x0") < F.col("__x1")) \
        & (F.col("__y0") < F.col("__y1"))
    corr = F.when(varying, F.try_divide(F.col("__cov"), F.col("__sx") * F.col("__sy")))
    return stats.select(F.col("states").cast("bigint"), corr.alias("correlation"))


def climate_destination_correlation(by_destination: DataFrame) -> DataFrame:
    """Correlation across states of mean home temperature and foreign-born share."""
    return pearson(by_destination, "mean_home_temperature", "foreign_born_share")


def climate_destination_correlation_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return climate_destination_correlation(climate_by_destination_job(spark, source_dir))


def arrivals_per_foreign_born(current: DataFrame, state: DataFrame) -> DataFrame:
    """Arrivals per thousand foreign-born residents for every state, ranked."""
    per_code = current.groupBy("i94addr").agg(F.count(F.lit(1)).alias("__n"))
    states = state.select("state_code", "state", "foreign_born")
    joined = states.join(per_code, states["state_code"] == per_code["i94addr"], "left")
    arrivals = F.coalesce(F.col("__n"), F.lit(0)).cast("bigint")
    rate = F.when(F.col("foreign_born") != 0,
                  1000.0 * arrivals / F.col("foreign_born").cast("double"))
    ranked = joined.select("state_code", "state", arrivals.alias("arrivals"),
                           F.col("foreign_born").cast("bigint"),
                           rate.alias("per_1000_foreign_born"))
    # One row per state: the ranking window spans the state list, which is bounded.
    order = Window.orderBy(F.desc_nulls_last("per_1000_foreign_born"),
                           F.asc("state_code"), F.asc("state"))
    return ranked.withColumn("rank", F.row_number().over(order).cast("int"))


def arrivals_per_foreign_born_job(spark: SparkSession, source_dir: str) -> DataFrame:
    current = current_arrivals(stage_arrivals(read_raw(spark, source_dir, "arrivals")))
    state = dim_state(stage_demographics(read_raw(spark, source_dir, "city_demographics")))
    return arrivals_per_foreign_born(current, state)


def state_population_city_grain(demographics: DataFrame) -> DataFrame:
    """State figures counting each city once instead of once per race row.

    A city's figure is, per column, the largest non-null value of its rows.
    """
    city_keys = ["city", "state_code", "state"]
    measures = ["median_age", "total_population", "male_population", "female_population",
                "foreign_born", "average_household_size"]
    cities = demographics.groupBy(*city_keys).agg(*[F.max(m).alias(m) for m in measures])
    out = cities.groupBy("state_code", "state").agg(
        F.count(F.lit(1)).alias("cities"),
        rounded_mean("median_age").alias("median_age"),
        F.sum("total_population").alias("total_population"),
        F.sum("male_population").alias("male_population"),
        F.sum("female_population").alias("female_population"),
        F.sum("foreign_born").alias("foreign_born"),
        rounded_mean("average_household_size").alias("average_household_size"))
    return out.select("state_code", "state", F.col("cities").cast("bigint"), "median_age",
                      "total_population", "male_population", "female_population",
                      "foreign_born", "average_household_size")


def city_match_rate(demographics: DataFrame, readings: DataFrame) -> DataFrame:
    """Per state: demographic cities, those with temperature readings, and the share.

    City names compare as exact text.  The reading cities are reduced to
    their distinct names before the join, so the join meets one row per name.
    """
    cities = demographics.select("state_code", "state", "city").distinct()
    measured = readings.select(F.col("city").alias("__city")).distinct() \
        .withColumn("__measured", F.lit(1))
    joined = cities.join(measured, F.col("city") == F.col("__city"), "left")
    out = joined.groupBy("state_code", "state").agg(
        F.count(F.lit(1)).cast("bigint").alias("cities"),
        F.count("__measured").cast("bigint").alias("matched_cities"))
    return out.withColumn("match_rate", F.col("matched_cities") / F.col("cities"))


def city_match_rate_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return city_match_rate(stage_demographics(read_raw(spark, source_dir, "city_demographics")),
                           read_raw(spark, source_dir, "city_temperatures"))


def state_population_city_grain_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return state_population_city_grain(
        stage_demographics(read_raw(spark, source_dir, "city_demographics")))


# Reference SQL (DuckDB) over the raw tables.
ARRIVALS_BY_STATE_SQL = with_star("""
SELECT st.state, CAST(max(st.foreign_born) AS BIGINT) AS foreign_born,
       CAST(count(f.migrant_id) AS BIGINT) AS total_migrants
FROM fact f LEFT JOIN dim_state st ON f.state_code = st.state_code
GROUP BY st.state
HAVING st.state IS NOT NULL AND st.state <> 'None'
ORDER BY total_migrants DESC, st.state
""")

TOP_STATES_SQL = ARRIVALS_BY_STATE_SQL + "LIMIT 5\n"

ARRIVALS_PER_FOREIGN_BORN_SQL = with_star("""
SELECT state_code, state, arrivals, foreign_born, per_1000_foreign_born,
       CAST(row_number() OVER (ORDER BY per_1000_foreign_born DESC NULLS LAST, state_code,
                               state) AS INTEGER) AS rank
FROM (SELECT s.state_code, s.state, CAST(coalesce(c.n, 0) AS BIGINT) AS arrivals,
             CAST(s.foreign_born AS BIGINT) AS foreign_born,
             CASE WHEN s.foreign_born <> 0
                  THEN 1000.0 * coalesce(c.n, 0) / s.foreign_born END AS per_1000_foreign_born
      FROM dim_state s
      LEFT JOIN (SELECT i94addr, count(*) AS n FROM current_arrivals GROUP BY 1) c
        ON s.state_code = c.i94addr) r
""")

CLIMATE_BY_DESTINATION_SQL = with_star("""
SELECT s.state_code, s.state, CAST(coalesce(f.arrivals, 0) AS BIGINT) AS arrivals,
       CAST(coalesce(f.with_home_temperature, 0) AS BIGINT) AS with_home_temperature,
       f.mean_home_temperature,
       CASE WHEN s.total_population <> 0
            THEN CAST(s.foreign_born AS DOUBLE) / s.total_population END AS foreign_born_share
FROM dim_state s
LEFT JOIN (SELECT f.state_code, count(*) AS arrivals,
                  count(f.temperature_id) AS with_home_temperature,
                  avg(t.average_temperature) FILTER (WHERE f.temperature_id IS NOT NULL)
                    AS mean_home_temperature
           FROM fact f LEFT JOIN dim_temperature t ON f.temperature_id = t.temperature_id
           GROUP BY f.state_code) f
  ON s.state_code = f.state_code
""")

CLIMATE_STATE_AFFINITY_SQL = with_star("""
SELECT b.band_start, s.state_code, CAST(coalesce(p.n, 0) AS BIGINT) AS arrivals,
       CAST(b.n AS DOUBLE) * s.n / t.n AS expected,
       coalesce(p.n, 0) / (CAST(b.n AS DOUBLE) * s.n / t.n) AS affinity
FROM (SELECT band_start, count(*) AS n FROM homes GROUP BY 1) b
CROSS JOIN (SELECT state_code, count(*) AS n FROM homes GROUP BY 1) s
CROSS JOIN (SELECT count(*) AS n FROM homes) t
LEFT JOIN (SELECT band_start, state_code, count(*) AS n FROM homes GROUP BY 1, 2) p
  ON p.band_start = b.band_start AND p.state_code = s.state_code
""", ("homes", """
SELECT CAST(floor(t.average_temperature / 5) * 5 AS INTEGER) AS band_start, f.state_code
FROM fact f JOIN dim_temperature t ON f.temperature_id = t.temperature_id
WHERE f.state_code IS NOT NULL
"""))

STATE_POPULATION_CITY_GRAIN_SQL = with_star(f"""
SELECT state_code, state, CAST(count(*) AS BIGINT) AS cities,
       {rounded_mean_sql('median_age')} AS median_age,
       CAST(sum(total_population) AS BIGINT) AS total_population,
       CAST(sum(male_population) AS BIGINT) AS male_population,
       CAST(sum(female_population) AS BIGINT) AS female_population,
       CAST(sum(foreign_born) AS BIGINT) AS foreign_born,
       {rounded_mean_sql('average_household_size')} AS average_household_size
FROM (SELECT city, state_code, state, max(median_age) AS median_age,
             max(total_population) AS total_population, max(male_population) AS male_population,
             max(female_population) AS female_population, max(foreign_born) AS foreign_born,
             max(average_household_size) AS average_household_size
      FROM staged_demographics GROUP BY city, state_code, state) c
GROUP BY state_code, state
""")

CITY_MATCH_RATE_SQL = with_star("""
SELECT state_code, state, CAST(count(*) AS BIGINT) AS cities,
       CAST(count(m.city) AS BIGINT) AS matched_cities, count(m.city) / count(*) AS match_rate
FROM (SELECT DISTINCT state_code, state, city FROM staged_demographics) c
LEFT JOIN (SELECT DISTINCT city FROM city_temperatures) m ON c.city = m.city
GROUP BY state_code, state
""")

ARRIVALS_WITH_STATE_SQL = with_star("""
SELECT f.*, s.* EXCLUDE (state_code) FROM fact f LEFT JOIN dim_state s ON f.state_code = s.state_code
""")
