"""Temperature reports: climatology, long-run trend, anomalies and gap filling.

The readings are city-month rows.  Aggregations key on a city or country;
windows run per city over at most one row per month of its record, so a
window partition is bounded by the calendar, not by the data volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.plans.staging import parse_day, stage_temperatures, with_staging
from starmart.sources.raw import read_raw

CITY = ["city", "country", "latitude", "longitude"]


def readings(raw: DataFrame) -> DataFrame:
    """Raw readings counted once each, with a valid date and a temperature."""
    distinct = raw.distinct()
    dated = distinct.select(*CITY, parse_day("dt").alias("dt"), "average_temperature")
    return dated.where(F.col("dt").isNotNull() & F.col("average_temperature").isNotNull()
                       & ~F.isnan("average_temperature"))


def temperature_monthly_climatology(staged: DataFrame) -> DataFrame:
    """Per country and calendar month: readings, mean, lowest and highest temperature."""
    kept = staged.where(F.col("average_temperature").isNotNull())
    return kept.groupBy("country", F.month("dt").alias("month")).agg(
        F.count(F.lit(1)).cast("bigint").alias("readings"),
        F.avg("average_temperature").alias("mean_temperature"),
        F.min("average_temperature").alias("min_temperature"),
        F.max("average_temperature").alias("max_temperature"))


def decimal_year(date: Column) -> Column:
    """Year plus (month - 1) / 12 of a date."""
    return F.year(date) + (F.month(date) - 1) / 12.0


def temperature_trend_by_country(raw: DataFrame) -> DataFrame:
    """Least-squares warming per country in degrees per century, all cities pooled.

    The slope is ``covar_pop(x, y) / var_pop(x)``; both are merged moments, so
    the country aggregate combines partially whatever its size.
    """
    r = readings(raw).select("country", F.col("dt"), decimal_year(F.col("dt")).alias("x"),
                             F.col("average_temperature").alias("y"))
    out = r.groupBy("country").agg(
        F.count(F.lit(1)).cast("bigint").alias("readings"),
        F.min(F.year("dt")).alias("first_year"),
        F.max(F.year("dt")).alias("last_year"),
        F.covar_pop("x", "y").alias("__cov"),
        F.var_pop("x").alias("__var"),
        F.min("x").alias("__x0"), F.max("x").alias("__x1"))
    slope = F.when(F.col("__x0") < F.col("__x1"), 100.0 * F.col("__cov") / F.col("__var"))
    return out.select("country", "readings", "first_year", "last_year",
                      slope.alias("slope_per_century"))


def city_temperature_anomaly(raw: DataFrame, baseline_from: str = "1951-01-01",
                             baseline_to: str = "1980-12-31",
                             report_from: str = "2000-01-01") -> DataFrame:
    """Readings from ``report_from`` on against the city's same-month baseline mean."""
    r = readings(raw)
    base = (r.where(F.col("dt").between(F.lit(baseline_from).cast("date"),
                                        F.lit(baseline_to).cast("date")))
            .groupBy(*CITY, F.month("dt").alias("__month"))
            .agg(F.avg("average_temperature").alias("baseline")))
    recent = r.where(F.col("dt") >= F.lit(report_from).cast("date")) \
        .withColumn("__month", F.month("dt"))
    keys = [recent[c].eqNullSafe(base[c]) for c in CITY + ["__month"]]
    condition = keys[0]
    for k in keys[1:]:
        condition = condition & k
    joined = recent.join(base, condition, "left")
    return joined.select(*[recent[c] for c in CITY], recent["dt"],
                         recent["average_temperature"], base["baseline"],
                         (recent["average_temperature"] - base["baseline"]).alias("anomaly"))


def temperature_gap_fill(raw: DataFrame) -> DataFrame:
    """Complete monthly series per city, filling gaps by linear interpolation.

    A month with readings is ``observed`` (their mean); a month between two
    observed months is ``interpolated`` by month distance; others are
    ``missing``.
    """
    dated = raw.distinct().select(*CITY, F.trunc(parse_day("dt"), "month").alias("dt"),
                                  "average_temperature").where(F.col("dt").isNotNull())
    valid = F.when(~F.isnan("average_temperature"), F.col("average_temperature"))
    observed = dated.groupBy(*CITY, "dt").agg(F.avg(valid).alias("observed"))
    spans = observed.groupBy(*CITY).agg(F.min("dt").alias("__first"), F.max("dt").alias("__last"))
    months = spans.select(*CITY, F.explode(F.sequence("__first", "__last",
                                                      F.expr("INTERVAL 1 MONTH"))).alias("dt"))
    seen = observed.select(*[F.col(c).alias(f"__o_{c}") for c in CITY + ["dt"]], "observed")
    match = [F.col(c).eqNullSafe(F.col(f"__o_{c}")) for c in CITY] + \
        [F.col("dt") == F.col("__o_dt")]
    series = months.join(seen, match, "left").select(*CITY, "dt", "observed")
    index = F.year("dt") * 12 + F.month("dt")
    series = series.withColumn("__i", index) \
        .withColumn("__seen_i", F.when(F.col("observed").isNotNull(), F.col("__i")))
    city = Window.partitionBy(*CITY).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before, after = city.orderBy("__i"), city.orderBy(F.desc("__i"))
    framed = series.select(
        *CITY, "dt", "observed", "__i",
        F.last("observed", ignorenulls=True).over(before).alias("__p"),
        F.last("__seen_i", ignorenulls=True).over(before).alias("__pi"),
        F.last("observed", ignorenulls=True).over(after).alias("__n"),
        F.last("__seen_i", ignorenulls=True).over(after).alias("__ni"))
    between = F.col("__p").isNotNull() & F.col("__n").isNotNull()
    filled = F.col("__p") + (F.col("__n") - F.col("__p")) * \
        (F.col("__i") - F.col("__pi")) / (F.col("__ni") - F.col("__pi"))
    temperature = F.when(F.col("observed").isNotNull(), F.col("observed")) \
        .when(between, filled)
    source = F.when(F.col("observed").isNotNull(), "observed") \
        .when(between, "interpolated").otherwise("missing")
    return framed.select(*CITY, "dt", temperature.alias("temperature"), source.alias("source"))


def _raw(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_raw(spark, source_dir, "city_temperatures")


def temperature_monthly_climatology_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return temperature_monthly_climatology(stage_temperatures(_raw(spark, source_dir)))


def temperature_trend_by_country_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return temperature_trend_by_country(_raw(spark, source_dir))


def city_temperature_anomaly_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return city_temperature_anomaly(_raw(spark, source_dir))


def temperature_gap_fill_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return temperature_gap_fill(_raw(spark, source_dir))


# Reference SQL (DuckDB) over the raw tables.

_READINGS_SQL = """
SELECT city, country, latitude, longitude, CAST(try_strptime(dt, '%Y-%m-%d') AS DATE) AS dt,
       average_temperature
FROM (SELECT DISTINCT * FROM city_temperatures) d
WHERE try_strptime(dt, '%Y-%m-%d') IS NOT NULL AND average_temperature IS NOT NULL
  AND NOT isnan(average_temperature)
"""

TEMPERATURE_MONTHLY_CLIMATOLOGY_SQL = with_staging("""
SELECT country, CAST(month(dt) AS INTEGER) AS month, CAST(count(*) AS BIGINT) AS readings,
       avg(average_temperature) AS mean_temperature, min(average_temperature) AS min_temperature,
       max(average_temperature) AS max_temperature
FROM staged_temperatures WHERE average_temperature IS NOT NULL GROUP BY ALL
""")

TEMPERATURE_TREND_BY_COUNTRY_SQL = f"""
WITH r AS ({_READINGS_SQL})
SELECT country, CAST(count(*) AS BIGINT) AS readings, CAST(min(year(dt)) AS INTEGER) AS first_year,
       CAST(max(year(dt)) AS INTEGER) AS last_year,
       CASE WHEN min(year(dt) + (month(dt) - 1) / 12.0) < max(year(dt) + (month(dt) - 1) / 12.0)
            THEN 100 * regr_slope(average_temperature, year(dt) + (month(dt) - 1) / 12.0)
       END AS slope_per_century
FROM r GROUP BY country
"""

CITY_TEMPERATURE_ANOMALY_SQL = f"""
WITH r AS ({_READINGS_SQL}),
base AS (SELECT city, country, latitude, longitude, month(dt) AS m,
                avg(average_temperature) AS baseline
         FROM r WHERE dt BETWEEN DATE '1951-01-01' AND DATE '1980-12-31' GROUP BY ALL)
SELECT r.city, r.country, r.latitude, r.longitude, r.dt, r.average_temperature, b.baseline,
       r.average_temperature - b.baseline AS anomaly
FROM r LEFT JOIN base b
  ON r.city IS NOT DISTINCT FROM b.city AND r.country IS NOT DISTINCT FROM b.country
 AND r.latitude IS NOT DISTINCT FROM b.latitude AND r.longitude IS NOT DISTINCT FROM b.longitude
 AND month(r.dt) = b.m
WHERE r.dt >= DATE '2000-01-01'
"""

TEMPERATURE_GAP_FILL_SQL = """
WITH d AS (
  SELECT city, country, latitude, longitude,
         CAST(date_trunc('month', CAST(try_strptime(dt, '%Y-%m-%d') AS DATE)) AS DATE) AS dt,
         CASE WHEN NOT isnan(average_temperature) THEN average_temperature END AS t
  FROM (SELECT DISTINCT * FROM city_temperatures) x
  WHERE try_strptime(dt, '%Y-%m-%d') IS NOT NULL),
obs AS (SELECT city, country, latitude, longitude, dt, avg(t) AS observed FROM d GROUP BY ALL),
spans AS (SELECT city, country, latitude, longitude, min(dt) AS f, max(dt) AS l FROM obs GROUP BY ALL),
months AS (SELECT city, country, latitude, longitude,
                  CAST(unnest(generate_series(f, l, INTERVAL 1 MONTH)) AS DATE) AS dt FROM spans),
series AS (
  SELECT m.city, m.country, m.latitude, m.longitude, m.dt, o.observed,
         year(m.dt) * 12 + month(m.dt) AS i
  FROM months m LEFT JOIN obs o
    ON m.city IS NOT DISTINCT FROM o.city AND m.country IS NOT DISTINCT FROM o.country
   AND m.latitude IS NOT DISTINCT FROM o.latitude AND m.longitude IS NOT DISTINCT FROM o.longitude
   AND m.dt = o.dt),
framed AS (
  SELECT *,
    last_value(observed IGNORE NULLS) OVER w_before AS p,
    last_value(CASE WHEN observed IS NOT NULL THEN i END IGNORE NULLS) OVER w_before AS pi,
    first_value(observed IGNORE NULLS) OVER w_after AS n,
    first_value(CASE WHEN observed IS NOT NULL THEN i END IGNORE NULLS) OVER w_after AS ni
  FROM series
  WINDOW w_before AS (PARTITION BY city, country, latitude, longitude ORDER BY i
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         w_after AS (PARTITION BY city, country, latitude, longitude ORDER BY i
                     ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING))
SELECT city, country, latitude, longitude, dt,
       CASE WHEN observed IS NOT NULL THEN observed
            WHEN p IS NOT NULL AND n IS NOT NULL THEN p + (n - p) * (i - pi) / (ni - pi) END
         AS temperature,
       CASE WHEN observed IS NOT NULL THEN 'observed'
            WHEN p IS NOT NULL AND n IS NOT NULL THEN 'interpolated' ELSE 'missing' END AS source
FROM framed
"""
