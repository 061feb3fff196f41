"""Streaming jobs: final tables against reference SQL, and restarts from a checkpoint
after new files arrive give the same final table."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_one_of_tied, assert_same_rows, data_dir, duck, duck_rows, spark_rows
from wxforge.plans import landing
from wxforge.streaming import jobs, runner
from wxforge.plans.sql import sql_text

JOBS = [
    "streaming_daily_weather",
    "streaming_wind_alerts",
    "streaming_station_sessions",
    "streaming_hourly_arrivals",
    "silent_station_alerts",
]


@pytest.mark.parametrize("name", JOBS)
def test_final_table_matches_reference_sql(spark, tables_dir, name):
    actual = spark_rows(getattr(jobs, name)(spark, tables_dir))
    expected = duck_rows(duck(tables_dir), sql_text(name))
    assert_same_rows(actual, expected)


def _split_by_arrival(spark, tables_dir, tmp_path, parts=3):
    """The readings written as several files by arrival time, to feed a stream in turns."""
    raw = spark.read.parquet(f"{tables_dir}/weather_hourly.parquet")
    ordered = raw.withColumn("_t", F.unix_micros("ingested_at"))
    cuts = ordered.approxQuantile("_t", [i / parts for i in range(1, parts)], 0.0)
    edges = [None, *cuts, None]
    chunks = []
    for lo, hi in zip(edges[:-1], edges[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("_t") > lo)
        if hi is not None:
            cond = cond & (F.col("_t") <= hi)
        chunks.append(ordered.where(cond).drop("_t"))
    return chunks


@pytest.mark.parametrize("name,stream", [
    ("streaming_daily_weather", jobs.daily_weather_stream),
    ("streaming_dedup_readings", jobs.dedup_readings_stream),
    ("streaming_wind_alerts", jobs.wind_alerts_stream),
    ("streaming_hourly_arrivals", jobs.hourly_arrivals_stream),
    ("silent_station_alerts", jobs.silent_stations_stream),
])
def test_restart_after_stop_gives_same_final_table(spark, tables_dir, tmp_path, name, stream):
    chunks = _split_by_arrival(spark, tables_dir, tmp_path)
    source = tmp_path / "source"
    table = source / "weather_hourly.parquet"
    work = str(tmp_path / "work")
    for chunk in chunks:
        chunk.coalesce(1).write.mode("append").parquet(str(table))
        q = stream(spark, str(source), work)
        q.awaitTermination()
    result = getattr(jobs, name)(spark, str(source), work)
    _compare(name, spark_rows(result), tables_dir)


def _compare(name, actual, tables_dir):
    con = duck(tables_dir)
    expected = duck_rows(con, sql_text(name))
    if name == "streaming_dedup_readings":
        candidates = duck_rows(
            con,
            "SELECT station_id, observed_at, temperature_c, humidity, wind_speed_kmh, ingested_at FROM ("
            + sql_text("timed_readings") + ")",
        )
        assert_one_of_tied(actual, expected, candidates, ["station_id", "observed_at"], "ingested_at")
    else:
        assert_same_rows(actual, expected)


def test_dedup_stream_takes_a_first_arrival(spark, tables_dir):
    _compare("streaming_dedup_readings", spark_rows(jobs.streaming_dedup_readings(spark, tables_dir)), tables_dir)


def test_file_ingest_stream_equals_batch_ingest(spark, tables_dir, tmp_path):
    work = str(tmp_path / "files")
    streamed = jobs.streaming_file_ingest(spark, tables_dir, work)
    batch = landing.ingest_landed_files(spark, tables_dir).select(
        "source_path", "line_number", "station_code", "observed_at", "temperature_c"
    )
    assert_same_rows(spark_rows(streamed), spark_rows(batch))
    assert_same_rows(
        spark_rows(jobs.file_ingest_quarantine(spark, work)),
        spark_rows(landing.malformed_csv_lines(spark, tables_dir)),
    )


def test_silence_is_alerted_once_while_it_lasts(spark, tmp_path):
    # Made-up readings: station 1 stops at 03:00, station 2 goes on, station 1 returns.
    source, work = str(tmp_path / "source"), str(tmp_path / "work")
    schema = ", ".join(["station_id long", "formatted_date string", "ingested_at timestamp"])

    def arrive(rows):
        sent = [(i, f"2020-05-{d:02d} {h:02d}:00:00 +0000", f"2020-05-{d:02d}T{h:02d}:05:00Z") for i, d, h in rows]
        frame = spark.createDataFrame(sent, "station_id long, formatted_date string, t string")
        frame.withColumn("ingested_at", F.col("t").cast("timestamp")).select(
            *[c.split()[0] for c in schema.split(", ")]
        ).coalesce(1).write.mode("append").parquet(f"{source}/weather_hourly.parquet")
        jobs.silent_stations_stream(spark, source, work).awaitTermination()
        log = spark.read.parquet(f"{work}/result")
        return [
            (r.station_id, r.silent, r.resumed, r.new)
            for r in log.select(
                "station_id", (F.unix_seconds("silent_since") % 86400 / 3600).cast("int").alias("silent"),
                (F.unix_seconds("resumed_at") % 86400 / 3600).cast("int").alias("resumed"), "new", "batch_id",
            ).orderBy("batch_id", "station_id").collect()
        ]

    assert arrive([(1, 1, 3), (2, 1, 3), (2, 1, 8)]) == []
    assert arrive([(2, 1, 10)]) == [(1, 3, None, True)]
    assert arrive([(2, 1, 12)]) == [(1, 3, None, True)]
    assert arrive([(2, 1, 13), (1, 1, 14)]) == [(1, 3, None, True), (1, 3, 14, False)]
    final = jobs.silent_station_alerts(spark, source, work).collect()
    assert len(final) == 1 and final[0].resumed_at is not None


def test_repeated_batch_adds_only_what_is_missing(spark, tmp_path):
    path = str(tmp_path / "batch_id=0")
    rows = spark.range(5).withColumn("t", F.when(F.col("id") > 2, F.col("id")))
    runner.write_once(rows.where("id < 4"), path)
    runner.write_once(rows, path)
    assert sorted(r.id for r in spark.read.parquet(path).collect()) == [0, 1, 2, 3, 4]


def test_daily_stream_reads_its_input_once(spark, tmp_path):
    query = jobs.daily_weather_stream(spark, data_dir(), str(tmp_path))
    query.awaitTermination()
    rows = spark.read.parquet(f"{data_dir()}/weather_hourly.parquet").count()
    assert [p.numInputRows for p in query.recentProgress if p.numInputRows] == [rows]


def test_batch_changes_the_days_it_adds_rows_to(spark, tmp_path):
    # Made-up instants: the second batch repeats the first day, completes the second one
    # and has a row without a station. Repeating that batch changes nothing.
    log = str(tmp_path)
    rows = spark.sql(
        "SELECT s AS station_id, timestamp_seconds(h * 3600) AS observed_at "
        "FROM VALUES (1L, 1), (1L, 25), (1L, 1000), (1L, 26), (NULL, 27) AS t(s, h)"
    )
    hour = F.unix_seconds("observed_at") / 3600

    def changed(batch, batch_id):
        months = runner.append_new(log, batch, batch_id, batch.columns)
        days = runner.stored_days(spark, log, batch_id, F.count(F.lit(1)).alias("n"), months=months)
        return sorted((r.station_id, str(r.formatted_date), r.n) for r in days.collect())

    assert changed(rows.where(hour.isin(1, 25, 1000)), 0) == [
        (1, "1970-01-01", 1), (1, "1970-01-02", 1), (1, "1970-02-11", 1)
    ]
    for _ in range(2):
        assert changed(rows.where(hour.isin(1, 26, 27)), 1) == [(1, "1970-01-02", 2)]
    assert changed(rows.where(hour == 1), 2) == []
