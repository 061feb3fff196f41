"""Jobs run again after their input changed, out-of-order and oddly dated streams, and
publishing after a crash. All readings here are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, data_dir, duck, duck_rows, spark_rows
from wxforge.plans import core
from wxforge.plans.sql import sql_text
from wxforge.sinks.published import PublishedStore
from wxforge.streaming import jobs


@pytest.mark.parametrize("name", ["daily_weather", "clean_readings", "column_medians"])
def test_second_run_sees_changed_input(spark, tmp_path, name):
    whole = spark.read.parquet(f"{data_dir()}/weather_hourly.parquet")
    table = str(tmp_path / "weather_hourly.parquet")
    cached = spark.sparkContext._jsc.getPersistentRDDs().size()
    for rows in (whole, whole.where("station_id % 2 = 0")):
        rows.write.mode("overwrite").parquet(table)
        actual = spark_rows(getattr(core, name)(spark, str(tmp_path)))
        con = duck(str(tmp_path))
        con.execute(f"CREATE OR REPLACE VIEW weather_hourly AS SELECT * FROM read_parquet('{table}/*.parquet')")
        assert_same_rows(actual, duck_rows(con, sql_text(name)))
    assert spark.sparkContext._jsc.getPersistentRDDs().size() == cached


def _reading(spark, observed: str, arrived: str, temperature: float = 1.0, wind: float = 200.0):
    schema = spark.read.parquet(f"{data_dir()}/weather_hourly.parquet").schema
    row = dict.fromkeys(schema.names) | {
        "station_id": 1, "formatted_date": observed, "temperature_c": temperature, "wind_speed_kmh": wind,
        "ingested_at": dt.datetime.fromisoformat(arrived + "+00:00"),
    }
    return spark.createDataFrame([tuple(row.values())], schema)


@pytest.mark.parametrize("name,stream", [
    ("streaming_daily_weather", jobs.daily_weather_stream),
    ("streaming_hourly_arrivals", jobs.hourly_arrivals_stream),
    ("streaming_dedup_readings", jobs.dedup_readings_stream),
    ("streaming_wind_alerts", jobs.wind_alerts_stream),
    ("streaming_station_sessions", jobs.instants_stream),
])
def test_disorder_and_future_dates_lose_no_rows(spark, tmp_path, name, stream):
    arrivals = [
        ("2010-05-02 12:00:00.000 +0000", "2010-05-02T12:05:00"),
        ("2030-01-01 00:00:00.000 +0000", "2010-05-02T12:06:00"),
        ("2099-01-01 00:00:00.000 +0000", "2010-05-02T12:07:00"),
        ("2010-05-02 06:00:00.000 +0000", "2010-05-02T06:05:00"),
        ("2010-04-20 06:00:00.000 +0000", "2010-04-20T06:05:00"),
        ("2010-05-02 12:00:00.000 +0000", "2010-05-02T12:08:00"),
    ]
    work = str(tmp_path / "work")
    for observed, arrived in arrivals:
        _reading(spark, observed, arrived).coalesce(1).write.mode("append").parquet(str(tmp_path / "weather_hourly.parquet"))
        stream(spark, str(tmp_path), work).awaitTermination()
    rows = getattr(jobs, name)(spark, str(tmp_path), work).collect()
    counted = {
        "streaming_daily_weather": lambda: sum(r.readings for r in rows),
        "streaming_station_sessions": lambda: sum(r.readings for r in rows),
        "streaming_hourly_arrivals": lambda: sum(r.rows for r in rows),
    }.get(name, lambda: len(rows))()
    assert counted == (6 if name == "streaming_hourly_arrivals" else 5)
    if name in ("streaming_dedup_readings", "streaming_wind_alerts"):
        assert spark.read.parquet(f"{work}/result").count() == 5  # none written twice


def test_one_instant_in_two_spellings_counts_twice(spark, tmp_path):
    a = _reading(spark, "2010-05-02 12:00:00.000 +0000", "2010-05-02T12:05:00")
    b = _reading(spark, "2010-05-02 14:00:00.000 +0200", "2010-05-02T12:05:00")
    a.union(b).union(a).write.parquet(str(tmp_path / "weather_hourly.parquet"))
    assert [r.readings for r in jobs.streaming_daily_weather(spark, str(tmp_path)).collect()] == [2]


def test_publishing_goes_on_after_an_interrupted_commit(spark, tmp_path):
    store = PublishedStore(spark, str(tmp_path / "store"))
    tables = {"a": spark.range(1), "b": spark.range(1)}
    store.publish(tables)
    (tmp_path / "store" / "_commits" / "_temporary" / "0").mkdir(parents=True)
    (tmp_path / "store" / "_commits" / "version=00000001").mkdir()
    store.publish({"a": spark.range(2), "b": spark.range(2)})
    assert [store.read(t).count() for t in tables] == [2, 2] and store.version() == 1
