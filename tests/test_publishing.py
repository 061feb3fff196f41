"""Publishing jobs against their reference SQL, and the laws of gated publishing."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, duck, duck_rows, spark_rows
from wxforge.plans import publishing
from wxforge.plans.sql import sql_text
from wxforge.sinks.published import PublishedStore

JOBS = [
    "gated_publish",
    "merge_daily_published",
    "incremental_daily_refresh",
    "daily_vs_published_diff",
    "monthly_vs_published_diff",
    "resume_after_stop",
]


@pytest.mark.parametrize("cutoff", [dt.datetime(2008, 1, 1, tzinfo=dt.timezone.utc),
                                    dt.datetime(2012, 6, 1, tzinfo=dt.timezone.utc)])
def test_incremental_refresh_equals_full_rebuild_for_any_cutoff(spark, tables_dir, cutoff):
    actual = spark_rows(publishing.incremental_daily_refresh(spark, tables_dir, cutoff))
    expected = duck_rows(duck(tables_dir), sql_text("incremental_daily_refresh"))
    assert_same_rows(actual, expected)


def _passing_tables(spark, tables_dir, tmp_path):
    """The given tables with only readings whose daily and monthly rows pass every gate:
    a station's rows are kept when its own checks pass."""
    by_station = publishing.quality.validation_report_by(
        *publishing.rollup_tables(spark, tables_dir, ids=False), ["station_id"]
    )
    good = by_station.groupBy("station_id").agg(
        F.count_if((F.col("severity") == "error") & (F.col("violations") > 0)).alias("bad")
    ).where("bad = 0").select("station_id")
    out = tmp_path / "passing"
    raw = spark.read.parquet(f"{tables_dir}/weather_hourly.parquet")
    raw.join(good, "station_id", "left_semi").write.parquet(str(out / "weather_hourly.parquet"))
    for name in ["daily_published", "monthly_published", "stations"]:
        spark.read.parquet(f"{tables_dir}/{name}.parquet").write.parquet(str(out / f"{name}.parquet"))
    return str(out)


def test_publish_is_idempotent_and_a_failed_gate_keeps_both_tables(spark, tables_dir, tmp_path):
    passing = _passing_tables(spark, tables_dir, tmp_path)
    store_root = str(tmp_path / "store")
    first = {r.table_name: r for r in publishing.gated_publish(spark, passing, store_root).collect()}
    assert all(r.published for r in first.values())
    store = PublishedStore(spark, store_root)
    daily_1 = spark_rows(store.read("daily_published"))
    monthly_1 = spark_rows(store.read("monthly_published"))
    second = {r.table_name: r for r in publishing.gated_publish(spark, passing, store_root).collect()}
    assert all(r.published for r in second.values())
    assert_same_rows(spark_rows(store.read("daily_published")), daily_1)
    # The full data set fails a gate: both tables keep exactly the rows published before.
    third = publishing.gated_publish(spark, tables_dir, store_root).collect()
    assert all(not r.published and r.first_failed_check is not None for r in third)
    assert_same_rows(spark_rows(store.read("daily_published")), daily_1)
    assert_same_rows(spark_rows(store.read("monthly_published")), monthly_1)


def test_publish_by_station_keeps_failing_stations_and_reruns_cleanly(spark, tables_dir, tmp_path):
    store_root = str(tmp_path / "store")
    first = spark_rows(publishing.gated_publish_by_station(spark, tables_dir, store_root))
    store = PublishedStore(spark, store_root)
    tables = [spark_rows(store.read(n)) for n in ("daily_published", "monthly_published")]
    second = spark_rows(publishing.gated_publish_by_station(spark, tables_dir, store_root))
    assert_same_rows(second, first)
    for n, before in zip(("daily_published", "monthly_published"), tables):
        assert_same_rows(spark_rows(store.read(n)), before)
    old = spark.read.parquet(f"{tables_dir}/daily_published.parquet")
    failing = [r.station_id for r in first.itertuples() if not r.published]
    kept = old.where(F.col("station_id").isin(failing)).groupBy("station_id").count().collect()
    now = {r.station_id: r.daily_rows for r in first.itertuples()}
    assert all(now[r.station_id] == r["count"] for r in kept)


def test_export_reads_back_to_the_tables(spark, tables_dir, tmp_path):
    out = str(tmp_path / "export")
    lines = publishing.export_rollups_csv(spark, tables_dir, out)
    daily, monthly = publishing.rollup_tables(spark, tables_dir)
    for name, table in (("daily_weather", daily), ("monthly_weather", monthly)):
        back = spark.read.options(header=True, escape='"').schema(table.schema).csv(f"{out}/{name}")
        assert_same_rows(spark_rows(back), spark_rows(table))
        written = [r.value for r in spark.read.text(f"{out}/{name}").collect()]
        returned = [r.line for r in lines.where(F.col("table_name") == name).orderBy("line_number").collect()]
        assert written == returned


def test_resume_recomputes_touched_days_and_logs_after_publish(spark, tables_dir, tmp_path):
    store_root = str(tmp_path / "store")
    # A restart that crashes before logging its run sees the same restart point.
    dry = spark_rows(publishing.resume_after_stop(spark, tables_dir, store_root, apply=False))
    again = spark_rows(publishing.resume_after_stop(spark, tables_dir, store_root, apply=False))
    assert_same_rows(again, dry)
    first = spark_rows(publishing.resume_after_stop(spark, tables_dir, store_root))
    assert_same_rows(first, dry)
    store = PublishedStore(spark, store_root)
    if len(first):
        daily = store.read("daily_published")
        fresh = publishing.rollup_tables(spark, tables_dir, ids=False)[0]
        keys = spark.createDataFrame(first[["station_id"]].assign(d=first["formatted_date"]).values.tolist(),
                                     "station_id long, d string").selectExpr("station_id", "cast(d as date) as formatted_date")
        got = spark_rows(daily.join(keys, ["station_id", "formatted_date"], "left_semi").drop("id"))
        want = spark_rows(fresh.join(keys, ["station_id", "formatted_date"], "left_semi"))
        assert_same_rows(got, want[list(got.columns)])
        # After the run is logged, nothing is pending any more.
        assert publishing.resume_after_stop(spark, tables_dir, store_root, apply=False).count() == 0
