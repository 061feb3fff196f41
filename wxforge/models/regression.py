"""Regression jobs: filling missing temperatures and forecasting tomorrow's mean."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import Imputer, VectorAssembler
from pyspark.ml.regression import GBTRegressor, LinearRegression
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from wxforge.functions import nan_to_null, observed_at
from wxforge.models.common import for_trees, held_out, report, with_time_features
from wxforge.operators.ordering import with_ordered_id
from wxforge.operators.quantiles import exact_medians
from wxforge.plans.core import readings, rollup_tables
from wxforge.session import join_small

IMPUTE_FEATURES = [
    "apparent_temperature_c", "humidity", "wind_speed_kmh", "month_of_year", "hour_of_day",
    "season_sin", "season_cos", "station_median_c",
]


def temperature_imputation_model(spark: SparkSession, tables_dir: str, with_metrics: bool = False):
    """Learn temperature from felt temperature, humidity, wind, time and the station's
    typical temperature, and predict it for every raw reading that lacks one; logs the
    held-out error next to that of filling with the station's median."""
    raw = readings(spark, tables_dir)
    rows = raw.select(
        "station_id",
        observed_at("formatted_date").alias("observed_at"),
        nan_to_null("temperature_c").alias("temperature_c"),
        nan_to_null("apparent_temperature_c").alias("apparent_temperature_c"),
        nan_to_null("humidity").alias("humidity"),
        nan_to_null("wind_speed_kmh").alias("wind_speed_kmh"),
    ).where(F.col("observed_at").isNotNull())
    medians = exact_medians(raw, ["station_id"], ["temperature_c"]).withColumnRenamed(
        "median_temperature_c", "station_median_c"
    )
    data = with_time_features(join_small(rows, medians, "station_id", "left")).persist()
    known = data.where(F.col("temperature_c").isNotNull())
    mask = held_out("station_id", "observed_at")
    train, test = known.where(~mask), known.where(mask)
    filled = [f"_f_{c}" for c in IMPUTE_FEATURES]
    pipeline = Pipeline(stages=[
        Imputer(inputCols=IMPUTE_FEATURES, outputCols=filled, strategy="median"),
        VectorAssembler(inputCols=filled, outputCol="features", handleInvalid="keep"),
        GBTRegressor(labelCol="temperature_c", featuresCol="features", maxIter=60, maxDepth=6, seed=7),
    ])
    model = pipeline.fit(for_trees(train))
    scored = model.transform(test)
    errors = scored.agg(
        F.avg(F.abs(F.col("prediction") - F.col("temperature_c"))).alias("model"),
        F.avg(F.abs(F.col("station_median_c") - F.col("temperature_c"))).alias("median"),
    ).collect()[0]
    metrics = report(spark, "temperature_imputation_model",
                     {"held_out_mae": errors["model"] or 0.0, "median_fill_mae": errors["median"] or 0.0})
    missing = data.where(F.col("temperature_c").isNull())
    out = model.transform(missing).select(
        "station_id", "observed_at", F.col("prediction").alias("predicted_temperature_c")
    )
    return (out, metrics) if with_metrics else out


LAGS = 7


def next_day_temperature_forecast(
    spark: SparkSession, tables_dir: str, test_share: float = 0.2, with_metrics: bool = False
):
    """Forecast each station's daily mean temperature from its previous seven days.

    Lags are gathered by shifting each daily row forward by 1..7 days and grouping by
    (station, target day), so no station is ever sorted in one task. Test days are the
    target days in the last ``test_share`` of all distinct dates; training uses earlier
    target days only. Logs test error next to persistence (yesterday's value)."""
    daily, _ = rollup_tables(spark, tables_dir, ids=False)
    values = daily.where(F.col("avg_temperature_c").isNotNull()).select(
        "station_id", "formatted_date", "avg_temperature_c"
    ).persist()
    shifted = values.select(
        "station_id",
        F.explode(F.sequence(F.lit(1), F.lit(LAGS))).alias("lag"),
        "formatted_date",
        "avg_temperature_c",
    ).select(
        "station_id",
        F.date_add("formatted_date", F.col("lag")).alias("formatted_date"),
        "lag",
        "avg_temperature_c",
    )
    lags = shifted.groupBy("station_id", "formatted_date").agg(
        *[F.max(F.when(F.col("lag") == k, F.col("avg_temperature_c"))).alias(f"lag_{k}") for k in range(1, LAGS + 1)],
        F.count(F.lit(1)).alias("_n"),
    ).where(F.col("_n") == LAGS)
    targets = values.join(lags, ["station_id", "formatted_date"], "inner")
    dates = with_ordered_id(daily.select("formatted_date").distinct(), ["formatted_date"], "pos")
    n_dates = dates.count()
    first_test = int(n_dates * (1 - test_share))
    test_dates = dates.where(F.col("pos") >= first_test).select("formatted_date")
    targets = with_time_features(
        targets.withColumn("_ts", F.to_timestamp("formatted_date")), "_ts"
    ).join(test_dates.withColumn("is_test", F.lit(True)), "formatted_date", "left").persist()
    feats = [f"lag_{k}" for k in range(1, LAGS + 1)] + ["season_sin", "season_cos"]
    model = Pipeline(stages=[
        VectorAssembler(inputCols=feats, outputCol="features"),
        LinearRegression(labelCol="avg_temperature_c", featuresCol="features", regParam=0.01),
    ]).fit(targets.where(F.col("is_test").isNull()))
    test = model.transform(targets.where(F.col("is_test")))
    errors = test.agg(
        F.avg(F.abs(F.col("prediction") - F.col("avg_temperature_c"))).alias("model"),
        F.avg(F.abs(F.col("lag_1") - F.col("avg_temperature_c"))).alias("persistence"),
    ).collect()[0]
    metrics = report(spark, "next_day_temperature_forecast",
                     {"test_mae": errors["model"] or 0.0, "persistence_mae": errors["persistence"] or 0.0})
    out = test.select("station_id", "formatted_date", F.col("prediction").alias("predicted_avg_temperature_c"))
    return (out, metrics) if with_metrics else out
