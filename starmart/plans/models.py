"""Learned views of arrivals and climate, trained and applied with Spark ML.

Training and scoring run on the cluster: feature preparation is built-in
column expressions and the estimators are Spark ML's distributed ones.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.dates import sas_date
from starmart.plans.staging import current_arrivals, stage_arrivals, stage_temperatures
from starmart.session import run_dir, table_path
from starmart.sources.raw import read_raw
from starmart.sources.tables import read_table, write_table

# Columns that reveal the label or the split; never used as features.
LEAKING_COLUMNS = ("depdate", "entdepd", "matflag", "dtadfile", "i94mon")
CATEGORICAL = ["visatype", "gender", "i94port", "entdepa", "airline_known", "stay_kind"]
NUMERIC = ["i94mode_f", "i94visa_f", "age_f", "allowed_days_f", "arrival_weekday_f",
           "arrival_day_of_year_f"]


def departure_features(current: DataFrame) -> DataFrame:
    """Model inputs of each arrival, from columns that do not reveal the label.

    The admitted-until date gives the allowed stay, as the logarithm of its days so
    that very long stays stay apart without outweighing the others; ``D/S`` (duration
    of status) and unreadable dates form their own kinds.
    """
    arrival = sas_date(F.col("arrdate"))
    until = F.try_to_date(F.col("dtaddto"), "MMddyyyy")
    allowed = F.datediff(until, arrival)
    kind = F.when(F.col("dtaddto") == "D/S", "duration_of_status") \
        .when(until.isNull(), "unknown").otherwise("dated")
    return current.select(
        "cicid", "i94mon", F.col("depdate").isNotNull().cast("double").alias("label"),
        F.coalesce(F.col("visatype"), F.lit("none")).alias("visatype"),
        F.coalesce(F.col("gender"), F.lit("none")).alias("gender"),
        F.coalesce(F.col("i94port"), F.lit("none")).alias("i94port"),
        F.coalesce(F.col("entdepa"), F.lit("none")).alias("entdepa"),
        F.col("airline").isNotNull().cast("string").alias("airline_known"),
        kind.alias("stay_kind"),
        F.coalesce(F.col("i94mode"), F.lit(0)).cast("double").alias("i94mode_f"),
        F.coalesce(F.col("i94visa"), F.lit(0)).cast("double").alias("i94visa_f"),
        F.coalesce(F.col("i94bir"), F.lit(-1)).cast("double").alias("age_f"),
        F.coalesce(F.signum(allowed) * F.log1p(F.abs(allowed)), F.lit(-1.0)).alias("allowed_days_f"),
        F.coalesce(F.dayofweek(arrival), F.lit(0)).cast("double").alias("arrival_weekday_f"),
        F.coalesce(F.dayofyear(arrival), F.lit(0)).cast("double").alias("arrival_day_of_year_f"))


def departure_pipeline() -> Pipeline:
    """Index and encode categories, assemble features, fit a logistic regression."""
    indexer = StringIndexer(inputCols=CATEGORICAL, outputCols=[f"{c}_i" for c in CATEGORICAL],
                            handleInvalid="keep")
    encoder = OneHotEncoder(inputCols=[f"{c}_i" for c in CATEGORICAL],
                            outputCols=[f"{c}_v" for c in CATEGORICAL], handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[f"{c}_v" for c in CATEGORICAL] + NUMERIC,
                                outputCol="raw_features")
    scaler = StandardScaler(inputCol="raw_features", outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50,
                               regParam=0.01)
    return Pipeline(stages=[indexer, encoder, assembler, scaler, model])


def departure_record_model(current: DataFrame, root: str,
                           train_months: tuple[int, int] = (1, 10),
                           score_months: tuple[int, int] = (11, 12)) -> DataFrame:
    """Train on the earlier extract months, store the model, score the later ones.

    Returns the stored scored rows: cicid and the probability that a
    departure gets recorded.  The features are stored first, since each step of the
    training reads them again.
    """
    write_table(departure_features(current), root, "departure_features")
    features = read_table(current.sparkSession, root, "departure_features")
    train = features.where(F.col("i94mon").between(*train_months))
    score = features.where(F.col("i94mon").between(*score_months))
    model = departure_pipeline().fit(train)
    model.write().overwrite().save(table_path(root, "departure_model"))
    scored = PipelineModel.load(table_path(root, "departure_model")).transform(score)
    out = scored.select("cicid", vector_to_array("probability")[1].alias("probability"))
    write_table(out, root, "departure_scores")
    return read_table(current.sparkSession, root, "departure_scores")


def departure_record_model_job(spark: SparkSession, source_dir: str) -> DataFrame:
    current = current_arrivals(stage_arrivals(read_raw(spark, source_dir, "arrivals")))
    return departure_record_model(current, run_dir(spark, "departure-model"))


CITY = ["city", "country", "latitude", "longitude"]


def city_climate_profiles(staged: DataFrame) -> DataFrame:
    """Per city: mean temperature of each calendar month over the staged readings.

    A month without readings takes the city's overall mean, so every city
    has a full twelve-month profile.
    """
    readings = staged.where(F.col("average_temperature").isNotNull())
    monthly = (readings.withColumn("__m", F.month("dt")).groupBy(*CITY)
               .pivot("__m", list(range(1, 13))).agg(F.avg("average_temperature")))
    overall = readings.groupBy(*CITY).agg(F.avg("average_temperature").alias("mean_temperature"))
    joined = monthly.join(overall, [monthly[c].eqNullSafe(overall[c]) for c in CITY]) \
        .select(*[monthly[c] for c in CITY], "mean_temperature",
                *[F.coalesce(monthly[str(m)], F.col("mean_temperature")).alias(f"m{m:02d}")
                  for m in range(1, 13)])
    return joined


def city_climate_clusters(staged: DataFrame, k: int = 5, seed: int = 7) -> DataFrame:
    """Cluster cities by their standardized seasonal profile with k-means.

    Output: the city columns, cluster, mean temperature and the seasonal range
    (warmest minus coldest month).  ``k`` is capped at the number of cities.
    The profiles are checkpointed, since k-means passes over them many times.
    """
    profiles = city_climate_profiles(staged).checkpoint()
    months = [f"m{m:02d}" for m in range(1, 13)]
    seasonal = F.greatest(*[F.col(m) for m in months]) - F.least(*[F.col(m) for m in months])
    cities = profiles.count()
    if cities < 2:
        clustered = profiles.withColumn("cluster", F.lit(0))
    else:
        assembler = VectorAssembler(inputCols=months, outputCol="profile")
        scaler = StandardScaler(inputCol="profile", outputCol="features", withMean=True)
        kmeans = KMeans(k=min(k, cities), seed=seed, featuresCol="features",
                        predictionCol="cluster")
        model = Pipeline(stages=[assembler, scaler, kmeans]).fit(profiles)
        clustered = model.transform(profiles)
    return clustered.select(*CITY, F.col("cluster").cast("int"), "mean_temperature",
                            seasonal.alias("seasonal_range"))


def city_climate_clusters_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return city_climate_clusters(stage_temperatures(read_raw(spark, source_dir,
                                                             "city_temperatures")))


def monthly_arrivals_forecast(current: DataFrame) -> DataFrame:
    """Arrivals per port in the month after the latest one, from a least-squares trend.

    All ports get the same month.  The trend covers every month from a port's
    first arrival to the latest month of the table; a month without arrivals
    counts as zero.  A port seen in one month only is forecast that month's count.
    Forecasts are never negative.
    """
    arrival = sas_date(F.col("arrdate"))
    month_index = F.year(arrival) * 12 + F.month(arrival) - 1
    counts = (current.where(F.col("i94port").isNotNull() & F.col("arrdate").isNotNull())
              .groupBy("i94port", month_index.alias("t"))
              .agg(F.count(F.lit(1)).cast("double").alias("n")))
    latest = counts.agg(F.max("t").alias("last"))
    # Months are counted from 0 at the port's first one; empty months add nothing to the sums.
    ports = counts.groupBy("i94port").agg(
        F.min("t").alias("first"), F.sum("n").alias("total"), F.sum(F.col("n") * F.col("t"))
        .alias("moment"), F.max("t").alias("seen"), F.max_by("n", "t").alias("newest"))
    port = ports.crossJoin(F.broadcast(latest)).withColumn(
        "months", F.col("last") - F.col("first") + 1)
    months = F.col("months")
    centre = (months - 1) / 2
    spread = months * (months * months - 1) / 12
    slope = (F.col("moment") - (F.col("first") + centre) * F.col("total")) / F.nullif(
        spread, F.lit(0.0))
    trend = F.col("total") / months + F.coalesce(slope, F.lit(0.0)) * (months - centre)
    target = F.col("last") + 1
    month = F.make_date((target / 12).cast("int"), (target % 12 + 1).cast("int"), F.lit(1))
    return port.select(
        "i94port", F.date_format(month, "yyyy-MM").alias("forecast_month"),
        months.cast("int").alias("history_months"),
        F.when(F.col("seen") == F.col("last"), F.col("newest")).otherwise(0).cast("bigint")
        .alias("last_arrivals"),
        F.round(F.greatest(trend, F.lit(0.0)), 1).alias("forecast_arrivals"))


def monthly_arrivals_forecast_job(spark: SparkSession, source_dir: str) -> DataFrame:
    current = current_arrivals(stage_arrivals(read_raw(spark, source_dir, "arrivals")))
    return monthly_arrivals_forecast(current)
