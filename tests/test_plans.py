"""Physical-plan checks: the core jobs run entirely in the JVM (no Python evaluation),
scans read only the columns they need, and filters reach the Parquet scan."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from wxforge.operators import cleaning, quantiles, rollups
from wxforge.plans import analytics, core, loading, publishing
from wxforge.streaming import runner

PYTHON_NODES = re.compile(r"BatchEvalPython|ArrowEvalPython|MapInPandas|FlatMapGroupsInPandas|PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "build",
    [
        lambda s, d: core.clean_frame(s, d),
        lambda s, d: rollups.daily_rollup(core.clean_frame(s, d)),
        lambda s, d: rollups.monthly_rollup(core.clean_frame(s, d)),
        lambda s, d: core.observation_time_parse(s, d),
        lambda s, d: analytics.reporting_gaps(s, d),
        lambda s, d: analytics.duplicate_rate_by_station(s, d),
    ],
)
def test_core_plans_have_no_python(spark, build):
    assert not PYTHON_NODES.search(_plan(build(spark, data_dir("sf0.001"))))


def test_medians_scan_reads_only_needed_columns(spark):
    raw = spark.read.parquet(f"{data_dir('sf0.001')}/weather_hourly.parquet")
    plan = _plan(cleaning.fill_with_medians(cleaning.typed_readings(raw)).select("station_id", "temperature_c"))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas and all("daily_summary" not in s for s in schemas)


def test_resume_filter_is_pushed_to_the_scan(spark):
    plan = _plan(publishing.pending_readings(core.readings(spark, data_dir("sf0.001")), 1_400_000_000_000_000))
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThan\(ingested_at", plan)


def test_reading_without_time_counts_in_medians_but_not_rollups(spark):
    # Made-up readings of one station: the second has no time but its temperature still
    # moves the median that fills the third.
    rows = [
        (1, "2006-01-01 00:00:00.000 +0000", 1.0),
        (1, None, 9.0),
        (1, "2006-01-01 01:00:00.000 +0000", None),
        (1, "2006-01-01 02:00:00.000 +0000", 3.0),
    ]
    raw = spark.createDataFrame(rows, "station_id long, formatted_date string, temperature_c double")
    for c in ["summary", "precip_type", "daily_summary"]:
        raw = raw.withColumn(c, F.lit(None).cast("string"))
    for c in ["apparent_temperature_c", "humidity", "wind_speed_kmh", "wind_bearing_deg",
              "visibility_km", "cloud_cover", "pressure_millibars"]:
        raw = raw.withColumn(c, F.lit(None).cast("double"))
    clean = cleaning.clean_readings(raw)
    temps = sorted(r.temperature_c for r in clean.collect())
    # The median of 1, 9 and 3 is 3; ignoring the row without a time would give 2.
    assert temps == [1.0, 3.0, 3.0]
    assert clean.count() == 3


def test_backfill_searches_the_feed_for_file_readings_once(spark, monkeypatch):
    plans = []
    typed_readings = cleaning.typed_readings
    monkeypatch.setattr(cleaning, "typed_readings", lambda df: plans.append(_plan(df)) or typed_readings(df))
    loading.backfill_daily_from_files(spark, data_dir())
    assert plans and "Join" not in plans[-1]


def test_refresh_computes_the_medians_as_of_the_cutoff_once(spark, monkeypatch):
    calls = []
    for module in (cleaning, publishing):
        found = module.exact_medians
        monkeypatch.setattr(module, "exact_medians", lambda *a, f=found, **k: calls.append(a) or f(*a, **k))
    publishing.incremental_daily_refresh(spark, data_dir())
    assert len(calls) == 2


def test_streamed_days_are_summed_before_they_are_chosen(spark, tmp_path):
    rows = spark.sql("SELECT id % 2 AS station_id, timestamp_seconds(id * 21600) AS observed_at FROM range(12)")
    runner.append_new(f"{tmp_path}/log", rows, 0, rows.columns)
    days = spark.sql("SELECT 0L AS station_id, DATE '1970-01-02' AS formatted_date")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with many days
    try:
        found = runner.stored_days(spark, f"{tmp_path}/log", days, F.count(F.lit(1)).alias("n"))
        plan = found._jdf.queryExecution().optimizedPlan().toString()
        assert [r.n for r in found.collect()] == [2]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert plan.index("Join LeftSemi") < plan.index("Aggregate")


def test_median_brackets_take_each_reading_once(spark, monkeypatch):
    brackets = []
    join_small = quantiles.join_small
    monkeypatch.setattr(quantiles, "join_small", lambda *a: brackets.append(_plan(a[1])) or join_small(*a))
    core.column_medians(spark, data_dir())
    assert brackets[0].rindex("ObjectHashAggregate") > brackets[0].rindex("Expand")


def test_late_row_impact_shuffles_the_readings_and_their_daily_sums_once(spark):
    plan = _plan(analytics.late_row_impact(spark, data_dir()))
    assert plan.count("FileScan parquet") == 1
    assert plan.count("Exchange hashpartitioning") == 2
