"""Classifiers that fill a missing label of clean readings from the measures."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wxforge.models.common import held_out, report, with_time_features
from wxforge.models.forest import Forest, fit_forest
from wxforge.plans.core import clean_frame
from wxforge.session import store

MEASURES = [
    "temperature_c", "apparent_temperature_c", "humidity", "wind_speed_kmh",
    "wind_bearing_deg", "visibility_km", "cloud_cover", "pressure_millibars",
]
TIME = ["month_of_year", "hour_of_day", "season_sin", "season_cos"]


def fit_label_model(
    labelled: DataFrame, features: list[str], num_trees: int = 40, max_depth: int = 10, seed: int = 7
) -> Forest:
    """A random forest over median-imputed features predicting the ``label`` column; its
    labels stand in order of their frequency."""
    counts = labelled.groupBy("label").count().orderBy(F.col("count").desc(), F.col("label")).collect()
    return fit_forest(labelled, features, {r["label"]: r["count"] for r in counts}, num_trees, max_depth, seed)


def _classify(spark: SparkSession, clean: DataFrame, label: Column, source: str, job: str):
    """Train on labelled rows outside the held-out tenth, report accuracy on it, and
    predict the rows without a label; ``source`` is the column that the label comes from."""
    rows = clean.select("station_id", "observed_at", *MEASURES, label.alias("label"), source)
    data = with_time_features(store(rows, "labelled-readings"))
    labelled = data.where(F.col("label").isNotNull())
    test_mask = held_out("station_id", "observed_at")
    train, test = labelled.where(~test_mask), labelled.where(test_mask)
    forest = fit_label_model(train, MEASURES + TIME)
    predicted = forest.predicted_label()
    scored = test.select("label", predicted.alias("predicted_label")).agg(
        F.avg((F.col("predicted_label") == F.col("label")).cast("double")).alias("accuracy"),
        F.avg((F.col("label") == F.lit(forest.labels[0])).cast("double")).alias("baseline"),
    ).collect()[0]
    metrics = report(spark, job, {
        "held_out_accuracy": scored["accuracy"] or 0.0, "majority_baseline": scored["baseline"] or 0.0,
    })
    return data.where(F.col("label").isNull()).withColumn("predicted_label", predicted), metrics


def precip_type_classifier(spark: SparkSession, tables_dir: str, with_metrics: bool = False):
    """Learn rain or snow from the measures and time, and fill it where a clean reading
    has no precipitation type; logs held-out accuracy."""
    clean = clean_frame(spark, tables_dir)
    norm = F.lower(F.trim("precip_type"))
    label = F.when(F.col("precip_type").isNull(), F.lit(None)).when(norm.isin("rain", "snow"), norm)
    base = clean.where(F.col("precip_type").isNull() | norm.isin("rain", "snow"))
    predicted, metrics = _classify(spark, base, label, "precip_type", "precip_type_classifier")
    out = predicted.where(F.col("precip_type").isNull()).select(
        "station_id", "observed_at", F.col("predicted_label").alias("predicted_precip_type")
    )
    return (out, metrics) if with_metrics else out


def summary_label_classifier(spark: SparkSession, tables_dir: str, with_metrics: bool = False):
    """Learn the condition label from the measures and time (not the daily text), and
    fill it where a clean reading has none; logs held-out accuracy and the baseline."""
    clean = clean_frame(spark, tables_dir)
    norm = F.lower(F.trim("summary"))
    label = F.when(F.col("summary").isNotNull() & (norm != ""), norm)
    predicted, metrics = _classify(spark, clean, label, "summary", "summary_label_classifier")
    out = predicted.where(F.col("summary").isNull()).select(
        "station_id", "observed_at", F.col("predicted_label").alias("predicted_summary")
    )
    return (out, metrics) if with_metrics else out
