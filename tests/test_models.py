"""Learning jobs: held-out quality bars, output coverage, and k-means against a plain
NumPy implementation of the same procedure."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir, spark_rows
from wxforge.models import anomaly, classifiers, clusters, regression
from wxforge.models.common import for_trees
from wxforge.models.forest import fit_forest
from wxforge.plans import core

SCALE = "sf0.01"


def _metrics(df):
    return {r.metric: r.value for r in df.collect()}


def test_precip_classifier_accuracy_and_coverage(spark):
    tables = data_dir(SCALE)
    out, metrics = classifiers.precip_type_classifier(spark, tables, with_metrics=True)
    m = _metrics(metrics)
    assert m["held_out_accuracy"] >= 0.95
    missing = core.clean_frame(spark, tables).where(F.col("precip_type").isNull()).count()
    assert out.count() == missing
    assert {r.predicted_precip_type for r in out.collect()} <= {"rain", "snow"}


def test_summary_classifier_beats_majority(spark):
    out, metrics = classifiers.summary_label_classifier(spark, data_dir(SCALE), with_metrics=True)
    m = _metrics(metrics)
    assert m["held_out_accuracy"] >= m["majority_baseline"] + 0.1
    assert out.where(F.col("predicted_summary").isNull()).count() == 0


def test_temperature_model_beats_median_fill(spark):
    tables = data_dir(SCALE)
    out, metrics = regression.temperature_imputation_model(spark, tables, with_metrics=True)
    m = _metrics(metrics)
    assert m["held_out_mae"] <= 1.0
    assert m["held_out_mae"] <= 0.5 * m["median_fill_mae"]
    timed = core.observation_time_parse(spark, tables).where(F.col("observed_at").isNotNull())
    raw = spark.read.parquet(f"{tables}/weather_hourly.parquet")
    missing = raw.where(F.col("temperature_c").isNull() | F.isnan("temperature_c")).join(
        timed.select("formatted_date").distinct(), "formatted_date", "left_semi"
    ).count()
    assert out.count() == missing


def test_forecast_beats_persistence(spark):
    out, metrics = regression.next_day_temperature_forecast(spark, data_dir(SCALE), with_metrics=True)
    m = _metrics(metrics)
    assert m["test_mae"] <= m["persistence_mae"]
    assert out.count() > 0


def _numpy_kmeans(station_ids, x, k, rounds=100):
    order = np.argsort(station_ids)
    centres = x[order[:k]].copy()
    assign = None
    for _ in range(rounds):
        d = np.sqrt(((x[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2))
        new = d.argmin(axis=1)
        for j in range(k):
            if (new == j).any():
                centres[j] = x[new == j].mean(axis=0)
        if assign is not None and (new == assign).all():
            break
        assign = new
    d = np.sqrt(((x - centres[assign]) ** 2).sum(axis=1))
    return assign, d


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_kmeans_matches_numpy(spark, scale):
    tables = data_dir(scale)
    points = spark_rows(clusters.standardised_features(core.clean_frame(spark, tables)))
    ids = points["station_id"].to_numpy()
    x = points[clusters.FEATURES].to_numpy(dtype=float)
    assign, dist = _numpy_kmeans(ids, x, min(4, len(ids)))
    got = spark_rows(clusters.station_climate_clusters(spark, tables)).set_index("station_id")
    for sid, a, d in zip(ids, assign, dist):
        assert got.loc[sid, "cluster"] == a
        assert abs(got.loc[sid, "distance"] - d) < 1e-9


def test_anomaly_scores_flag_percent_humidity(spark):
    tables = data_dir(SCALE)
    scores = anomaly.reading_anomaly_scores(spark, tables)
    timed = core.observation_time_parse(spark, tables).where(F.col("observed_at").isNotNull()).count()
    assert scores.count() == timed
    raw = spark.read.parquet(f"{tables}/weather_hourly.parquet")
    percent = raw.where((F.col("humidity") > 1.5) & ~F.isnan("humidity")).count()
    flagged = scores.where(F.col("flagged") & (F.col("worst_column") == "humidity")).count()
    assert percent == 0 or flagged >= 0.5 * percent


def test_trees_learn_from_few_partitions(spark):
    rows = spark.range(1_000).repartition(50).persist()
    few = for_trees(rows)
    assert few.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    assert few.count() == 1_000


def test_forest_finds_limits_between_coarse_quantiles(spark):
    # Made-up rows: the label changes midway between two of 32 even quantiles.
    x, y = F.col("id") / 20_000, F.pmod(F.xxhash64("id"), F.lit(1_000)).cast("double")
    rows = spark.range(20_000).select(
        x.alias("x"),
        F.when(F.col("id") % 50 > 0, y).alias("y"),
        F.when(x > 33 / 64, "high").otherwise("low").alias("label"),
    ).repartition(3)
    counts = {r["label"]: r["count"] for r in rows.groupBy("label").count().orderBy("label").collect()}
    forest = fit_forest(rows, ["x", "y"], counts, trees=5, depth=3, seed=1)
    scored = rows.select("label", forest.predicted_label().alias("predicted"))
    assert scored.where("label = predicted").count() >= 0.995 * 20_000
    assert scored.where("predicted IS NULL").count() == 0


def test_forest_learns_joint_conditions_of_many_labels(spark):
    # Made-up rows: four labels, each a corner of two features.
    corner = F.when(F.col("x") > 0.5, 2).otherwise(0) + F.when(F.col("y") > 0.3, 1).otherwise(0)
    points = spark.range(20_000).select(F.rand(1).alias("x"), F.rand(2).alias("y"))
    rows = spark.createDataFrame(points.withColumn("label", corner.cast("string")).toPandas())
    counts = {r["label"]: r["count"] for r in rows.groupBy("label").count().orderBy("label").collect()}
    forest = fit_forest(rows, ["x", "y"], counts, trees=5, depth=9, seed=1)
    scored = rows.select("label", forest.predicted_label().alias("predicted"))
    assert scored.where("label = predicted").count() >= 0.99 * 20_000


def test_forest_of_one_label_predicts_it(spark):
    rows = spark.createDataFrame([(1.0, "rain"), (None, "rain"), (float("nan"), "rain")], "x double, label string")
    forest = fit_forest(rows, ["x"], {"rain": 3}, trees=2, depth=2, seed=1)
    assert {r[0] for r in rows.select(forest.predicted_label()).collect()} == {"rain"}
