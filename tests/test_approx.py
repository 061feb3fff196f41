"""Approximate answers checked against their stated error bounds on exact values, and
the sample against its size bound and reproducibility."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, data_dir, duck, duck_rows, spark_rows
from wxforge.plans import analytics, approx, core
from wxforge.plans.sql import sql_text


def _rank_ok(values, v, target, slack):
    """Some rank of ``v`` among sorted ``values`` (ties span their ranks) is within slack."""
    lo = sum(1 for x in values if x < v) + 1
    hi = sum(1 for x in values if x <= v)
    return hi >= target - slack and lo <= target + slack and hi >= lo


def test_late_row_impact_matches_reference_sql(spark, tables_dir):
    actual = spark_rows(analytics.late_row_impact(spark, tables_dir))
    expected = duck_rows(duck(tables_dir), sql_text("late_row_impact"))
    assert_same_rows(actual, expected)


def test_late_copies_change_only_the_mean_of_all_readings(spark, tmp_path):
    # Made-up readings of one day: sent on time and again late, sent late only, without
    # a temperature, and without a station.
    rows = [(1, "00", 2.0, 1), (1, "00", 2.0, 9), (1, "00", 2.0, 9), (1, "01", 8.0, 9), (1, "02", float("nan"), 9),
            (2, "00", 5.0, 9), (3, "00", 5.0, 1), (None, "00", 5.0, 9)]
    raw = spark.createDataFrame(rows, "station_id long, hour string, temperature_c double, sent int").select(
        "station_id", "temperature_c",
        F.concat(F.lit("2020-05-01 "), "hour", F.lit(":00:00.000 +0000")).alias("formatted_date"),
        F.expr("timestamp_seconds(unix_date(DATE '2020-05-01') * 86400L + sent * 86400L)").alias("ingested_at"),
    )
    schema = spark.read.parquet(f"{data_dir()}/weather_hourly.parquet").schema
    raw.select(
        *[F.col(f.name) if f.name in raw.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in schema]
    ).write.parquet(f"{tmp_path}/weather_hourly.parquet")
    found = analytics.late_row_impact(spark, str(tmp_path)).drop("formatted_date").collect()
    assert {tuple(r) for r in found} == {(1, 4, 5.0, 2.0), (2, 1, 5.0, None), (None, 1, None, None)}


def test_quartiles_within_rank_bound(spark, tables_dir):
    clean = core.clean_frame(spark, tables_dir).where(F.col("temperature_c").isNotNull())
    values = clean.groupBy("station_id").agg(F.collect_list("temperature_c").alias("v")).collect()
    by_station = {r.station_id: sorted(r.v) for r in values}
    for r in approx.approx_temperature_quantiles(spark, tables_dir).collect():
        vals = by_station[r.station_id]
        n = len(vals)
        assert r["values"] == n
        for q, v in ((0.25, r.p25_temperature_c), (0.5, r.p50_temperature_c), (0.75, r.p75_temperature_c)):
            assert _rank_ok(vals, v, q * n, 0.01 * n + 1)


def test_station_medians_within_rank_bound(spark, tables_dir):
    raw = spark.read.parquet(f"{tables_dir}/weather_hourly.parquet").toPandas()
    for r in approx.approx_station_medians(spark, tables_dir).collect():
        rows = raw[raw.station_id == r.station_id]
        for c in ("temperature_c", "humidity", "wind_speed_kmh"):
            vals = sorted(x for x in rows[c] if not pd.isna(x))
            got = r[f"median_{c}"]
            if not vals:
                assert got is None
                continue
            assert _rank_ok(vals, got, len(vals) / 2, 0.005 * len(vals) + 1)


def test_reporting_days_within_bound(spark, tables_dir):
    exact = {r.station_id: r.days_with_data for r in analytics.station_activity(spark, tables_dir).collect()}
    exact_raw = (
        spark_rows(core.observation_time_parse(spark, tables_dir))
        .dropna(subset=["utc_date"]).groupby("station_id")["utc_date"].nunique().to_dict()
    )
    got = {r.station_id: r.days_with_data for r in approx.approx_reporting_days(spark, tables_dir).collect()}
    assert set(got) == set(exact_raw)
    errors = [abs(got[s] - exact_raw[s]) / exact_raw[s] for s in got]
    assert max(errors) <= 0.10
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)
    assert exact  # registered stations exist


def test_summary_top_within_bounds(spark, tables_dir):
    raw = spark.read.parquet(f"{tables_dir}/weather_hourly.parquet").select("daily_summary").toPandas()
    counts = raw["daily_summary"].dropna().value_counts()
    n = int(counts.sum())
    tenth = counts.iloc[min(9, len(counts) - 1)]
    got = {r.daily_summary: r.rows for r in approx.approx_daily_summary_top(spark, tables_dir).collect()}
    assert len(got) <= 10
    for text, rows in got.items():
        assert abs(rows - counts[text]) <= 0.001 * n
    for text, c in counts.items():
        if c > tenth + 0.002 * n:
            assert text in got


def test_sample_is_reproducible_and_sized(spark, tables_dir):
    a = spark_rows(approx.sampled_readings(spark, tables_dir, 0.1, seed=7))
    b = spark_rows(approx.sampled_readings(spark, tables_dir, 0.1, seed=7))
    assert_same_rows(a, b)
    clean = spark_rows(core.clean_frame(spark, tables_dir).select("station_id"))
    sizes = clean.groupby("station_id").size()
    got = a.groupby("station_id").size()
    for s, n in sizes.items():
        k = got.get(s, 0)
        assert abs(k - n * 0.1) <= 4 * math.sqrt(n * 0.1 * 0.9) + 1
