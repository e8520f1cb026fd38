"""Learned views: held-out quality of the departure model, clusters and forecasts."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from starmart.plans import models
from starmart.plans.staging import current_arrivals, stage_arrivals, stage_temperatures
from starmart.session import run_dir
from starmart.sources.raw import read_raw


def _auc(pairs):
    """Area under the ROC curve by ranks; tied scores count half."""
    ordered = sorted(pairs)
    ranks: dict = {}
    i = 0
    while i < len(ordered):
        j = i
        while j < len(ordered) and ordered[j][0] == ordered[i][0]:
            j += 1
        ranks[ordered[i][0]] = (i + j + 1) / 2.0
        i = j
    positives = [p for p, y in pairs if y == 1]
    n_pos, n_neg = len(positives), len(pairs) - len(positives)
    rank_sum = sum(ranks[p] for p in positives)
    return (rank_sum - n_pos * (n_pos + 1) / 2.0) / (n_pos * n_neg)


def test_departure_model_scores_held_out_months(spark, data_dir):
    source = os.path.join(data_dir, "sf0.01")
    current = current_arrivals(stage_arrivals(read_raw(spark, source, "arrivals")))
    scores = models.departure_record_model(current, run_dir(spark, "test-model"))
    labels = current.where(F.col("i94mon").isin(11, 12)).select(
        "cicid", F.col("depdate").isNotNull().cast("int").alias("y"))
    pairs = [(r["probability"], r["y"]) for r in scores.join(labels, "cicid").collect()]
    assert len(pairs) == labels.count() == scores.count()
    assert all(0.0 <= p <= 1.0 for p, _ in pairs)
    assert _auc(pairs) >= 0.60


def test_departure_model_reads_stored_features(spark, small_dir):
    root = run_dir(spark, "test-features")
    current = current_arrivals(stage_arrivals(read_raw(spark, small_dir, "arrivals")))
    models.departure_record_model(current, root)
    assert spark.read.parquet(f"{root}/departure_features").count() == current.count()


def test_departure_features_tell_long_stays_apart(spark, small_dir):
    current = current_arrivals(stage_arrivals(read_raw(spark, small_dir, "arrivals")))
    row = current.where("arrdate IS NOT NULL").limit(1)
    until = spark.createDataFrame([("01012030",), ("01012040",), ("01012090",)], "dtaddto string")
    features = models.departure_features(row.drop("dtaddto").crossJoin(until))
    assert features.select("allowed_days_f").distinct().count() == 3


def test_city_clusters_cover_every_city(spark, data_dir):
    source = os.path.join(data_dir, "sf0.01")
    staged = stage_temperatures(read_raw(spark, source, "city_temperatures"))
    out = models.city_climate_clusters(staged, k=3)
    cities = staged.where("average_temperature IS NOT NULL").select(*models.CITY).distinct().count()
    assert out.count() == cities
    assert {r[0] for r in out.select("cluster").distinct().collect()} <= {0, 1, 2}


def test_forecast_follows_a_linear_trend(spark):
    base = 20454  # 2016-01-01 as a day number
    rows = []
    for month, n in enumerate([10, 20, 30]):
        rows += [(len(rows) + i, "AAA", base + 31 * month) for i in range(n)]
    current = spark.createDataFrame(rows, "cicid bigint, i94port string, arrdate int")
    out = models.monthly_arrivals_forecast(current).first()
    assert out["forecast_month"] == "2016-04"
    assert out["forecast_arrivals"] == 40.0 and out["last_arrivals"] == 30


def test_forecast_counts_empty_months_and_has_one_target(spark):
    base = 20454  # 2016-01-01 as a day number
    counts = {("GAP", 0): 6, ("GAP", 3): 6, ("OLD", 0): 9, ("NEW", 3): 4}
    rows = [(i, port, base + 31 * month) for (port, month), n in counts.items() for i in range(n)]
    current = spark.createDataFrame(rows, "cicid bigint, i94port string, arrdate int")
    found = {row.i94port: row for row in models.monthly_arrivals_forecast(current).collect()}
    assert {row.forecast_month for row in found.values()} == {"2016-05"}
    # Least squares over 6, 0, 0, 6 is flat; over 9, 0, 0, 0 it falls below zero.
    assert (found["GAP"].forecast_arrivals, found["OLD"].forecast_arrivals) == (3.0, 0.0)
    assert (found["NEW"].forecast_arrivals, found["OLD"].last_arrivals) == (4.0, 0)


def test_clusters_with_a_single_city(spark):
    rows = [(f"2012-{m:02d}-01", float(m), 0.1, "Solo", "K", "1N", "1E") for m in range(1, 13)]
    raw = spark.createDataFrame(rows, "dt string, average_temperature double, "
                                "average_temperature_uncertainty double, city string, "
                                "country string, latitude string, longitude string")
    out = models.city_climate_clusters(stage_temperatures(raw)).collect()
    assert len(out) == 1 and out[0]["cluster"] == 0 and out[0]["seasonal_range"] == 11.0
