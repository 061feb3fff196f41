"""Backfilling from files, resumed loads, and the run from a folder to SQL tables."""

from __future__ import annotations

import zipfile

from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, duck, duck_rows, spark_rows
from tests.test_golden import DAILY, GOLDEN_CSV
from wxforge.plans import landing, loading, publishing
from wxforge.plans.sql import sql_text


def test_backfill_equals_the_daily_table_over_feed_and_hole_filling_rows(spark, tables_dir):
    actual = spark_rows(loading.backfill_daily_from_files(spark, tables_dir))
    con = duck(tables_dir)
    files = landing.ingest_landed_files(spark, tables_dir).withColumn("observed_at", F.unix_micros("observed_at")).toPandas()
    con.register("files", files)
    con.execute(f"""CREATE TABLE holes AS
        WITH codes AS (SELECT station_code, min(station_id) AS station_id FROM stations GROUP BY 1),
        timed AS ({sql_text('timed_readings')})
        SELECT c.station_id, f.* FROM files f JOIN codes c USING (station_code)
        WHERE f.observed_at IS NOT NULL AND c.station_id IS NOT NULL AND NOT EXISTS (
            SELECT 1 FROM timed t WHERE t.station_id = c.station_id AND epoch_us(t.observed_at) = f.observed_at)""")
    con.execute(f"""CREATE VIEW every_reading AS SELECT * FROM weather_hourly UNION ALL BY NAME
        SELECT * EXCLUDE (source_path, line_number, station_code, observed_at) FROM holes""")
    daily = duck_rows(con, sql_text("daily_weather").replace("FROM weather_hourly", "FROM every_reading"))
    assert_same_rows(actual.drop(columns="file_readings"), daily)
    distinct = con.execute("SELECT count(*) FROM (SELECT DISTINCT station_id, observed_at FROM holes)").fetchone()[0]
    rows = con.execute("SELECT count(*) FROM holes").fetchone()[0]
    assert distinct <= actual.file_readings.sum() <= rows


def test_resumed_load_ingests_open_files_once(spark, tables_dir, tmp_path):
    root = str(tmp_path / "load")
    first = {r.path: r for r in loading.resume_landed_load(spark, tables_dir, root).collect()}
    selected = {r.path for r in landing.landed_file_inventory(spark, tables_dir).where("selected").collect()}
    assert set(first) == selected
    con = duck(tables_dir)
    loaded = set(con.execute("""SELECT f.path, f.modified_at, f.length FROM run_files f JOIN etl_runs r USING (run_id)
        WHERE lower(trim(r.status)) = 'success'""").fetchall())
    present = con.execute("SELECT path, modified_at, length FROM landed_files").fetchall()
    for version in present:
        if version[0] in selected:
            other = any(v[0] == version[0] for v in loaded)
            assert first[version[0]].state == ("loaded" if version in loaded else "changed" if other else "new")
    readings = landing.ingest_landed_files(spark, tables_dir)
    counts = {r.source_path: r["count"] for r in readings.groupBy("source_path").count().collect()}
    bad = {r.source_path: r["count"] for r in landing.malformed_csv_lines(spark, tables_dir).groupBy("source_path").count().collect()}
    for path, r in first.items():
        expected = (0, 0) if r.state == "loaded" else (counts.get(path, 0), bad.get(path, 0))
        assert (r.readings, r.quarantined) == expected
    # After the commit nothing is open, and a second run stores no reading again.
    again = loading.resume_landed_load(spark, tables_dir, root).collect()
    assert {r.state for r in again} <= {"loaded"}
    assert loading.loaded_readings(spark, root).count() == sum(r.readings for r in first.values())


def test_folder_becomes_two_sql_tables(spark, tmp_path):
    spark.sql("DROP VIEW IF EXISTS daily_weather")
    spark.sql("DROP VIEW IF EXISTS monthly_weather")
    station = tmp_path / "landing" / "GOLD"
    station.mkdir(parents=True)
    # A made-up day whose humidity of 7 fails a gate: nothing is published.
    (station / "observations.csv").write_text(GOLDEN_CSV.replace(",0,190,16", ",7,190,16").replace(",31,0,150", ",31,7,150"))
    assert publishing.folder_to_sql_tables(spark, str(tmp_path / "landing")).count() == 0
    assert not spark.catalog.tableExists("daily_weather")
    # The archive beside it holds the right values and wins.
    with zipfile.ZipFile(station / "observations.csv.zip", "w") as archive:
        archive.writestr("observations.csv", GOLDEN_CSV)
    for _ in range(2):
        rows = publishing.folder_to_sql_tables(spark, str(tmp_path / "landing")).orderBy("id").collect()
        assert [(r.id, str(r.formatted_date), r.avg_temperature_c) for r in rows] == [d[:3] for d in DAILY]
        assert [r.mode_precip_type for r in rows] == ["snow", "rain", None, None, "rain"]
    assert spark.sql("SELECT count(*) AS n FROM monthly_weather").first().n == 4
