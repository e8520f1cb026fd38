"""Combinations of traveller attributes among which overstays are more or less common."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import sas_date
from starmart.plans.staging import current_arrivals, staged_arrivals, with_staging

ATTRIBUTES = ["i94res", "i94port", "i94addr", "i94mode", "visatype", "gender", "airline"]


def overstay_patterns(current: DataFrame, min_share: float = 0.01,
                      as_of: dt.date | str = "2017-01-01") -> DataFrame:
    """Every combination of attribute values that at least ``min_share`` of arrivals fit.

    An attribute is null where the combination leaves it open.  ``lift`` is the overstay rate
    among those that fit over that of all arrivals, null if nobody overstayed.  Arrivals
    without a readable admitted-until date take no part.

    A combination is no more common than each of its values.  So rare values are
    blanked first, which leaves few different rows to count combinations of.
    """
    until, left = F.try_to_date(F.col("dtaddto"), "MMddyyyy"), sas_date(F.col("depdate"))
    over = F.when(F.col("depdate").isNull(), until < F.lit(str(as_of)).cast("date")).otherwise(
        left > until)
    dated = current.where(until.isNotNull()).groupBy(*ATTRIBUTES).agg(
        F.count(F.lit(1)).alias("arrivals"), F.count_if(over).alias("overstays")).persist()
    everyone = dated.agg(F.coalesce(F.sum("arrivals"), F.lit(0)).alias("n"),
                         F.sum("overstays").alias("over")).first()
    frequent = F.sum("arrivals") / F.lit(float(everyone.n or 1)) >= min_share
    # At most 1 / min_share values of each attribute are frequent.
    common = {name: [row[0] for row in dated.where(F.col(name).isNotNull()).groupBy(name)
                     .agg(frequent.alias("frequent")).where("frequent").collect()]
              for name in ATTRIBUTES}
    blanked = dated.select("arrivals", "overstays", *[
        F.when(F.col(name).isin(values), F.col(name)).alias(name)
        for name, values in common.items()])
    counted = blanked.groupBy(*ATTRIBUTES).agg(F.sum("arrivals").alias("arrivals"),
                                               F.sum("overstays").alias("overstays"))
    patterns = counted.cube(*ATTRIBUTES).agg(
        F.sum("arrivals").alias("fit"), F.sum("overstays").alias("over"),
        frequent.alias("frequent"), *[F.grouping(name).alias(f"open_{name}") for name in ATTRIBUTES])
    fits = " AND ".join(f"(open_{name} = 1 OR {name} IS NOT NULL)" for name in ATTRIBUTES)
    some = " OR ".join(f"open_{name} = 0" for name in ATTRIBUTES)
    rate = F.lit(everyone.over / everyone.n if everyone.over else None).cast("double")
    return patterns.where(f"frequent AND {fits} AND ({some})").select(
        *ATTRIBUTES, F.col("fit").alias("arrivals"), F.col("over").alias("overstays"),
        (F.col("over") / F.col("fit") / rate).alias("lift"))


def overstay_patterns_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Overstay patterns that at least one in a hundred current arrivals fit."""
    return overstay_patterns(current_arrivals(staged_arrivals(spark, source_dir)))


# Reference SQL (DuckDB) over the raw tables: counts every combination there is.
OVERSTAY_PATTERNS_SQL = with_staging(f"""
SELECT {", ".join(ATTRIBUTES)}, arrivals, overstays,
       (overstays / arrivals) / nullif(all_over / all_arrivals, 0) AS lift
FROM (SELECT {", ".join(ATTRIBUTES)}, count(*) AS arrivals,
             count(*) FILTER (WHERE over) AS overstays,
             {", ".join(f"grouping({name}) AS open_{name}" for name in ATTRIBUTES)}
      FROM dated GROUP BY CUBE ({", ".join(ATTRIBUTES)})) c,
     (SELECT count(*) AS all_arrivals, count(*) FILTER (WHERE over) AS all_over FROM dated) t
WHERE arrivals / all_arrivals >= CAST(0.01 AS DOUBLE)
  AND {" AND ".join(f"(open_{name} = 1 OR {name} IS NOT NULL)" for name in ATTRIBUTES)}
  AND {" + ".join(f"open_{name}" for name in ATTRIBUTES)} < {len(ATTRIBUTES)}
""", ("dated", """
SELECT *, CASE WHEN depdate IS NULL THEN admitted_until < DATE '2017-01-01'
               ELSE DATE '1960-01-01' + depdate > admitted_until END AS over
FROM (SELECT *, CAST(try_strptime(dtaddto, '%m%d%Y') AS DATE) AS admitted_until
      FROM current_arrivals) u
WHERE admitted_until IS NOT NULL"""))
