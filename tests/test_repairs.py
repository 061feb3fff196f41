"""Publishing repaired readings: reference SQL, what is stored, and reruns."""

from __future__ import annotations

from tests.conftest import assert_same_rows, duck, duck_rows, spark_rows
from wxforge.plans import repairs
from wxforge.plans.sql import sql_text
from wxforge.sinks.published import PublishedStore


def test_built_rows_match_reference_sql(spark, tables_dir, tmp_path):
    root = str(tmp_path / "published")
    built = spark_rows(repairs.repair_and_publish(spark, tables_dir, root))
    assert_same_rows(built, duck_rows(duck(tables_dir), sql_text("repair_and_publish")))

    store = PublishedStore(spark, root)
    for name, published, held_back in (
        ("daily", repairs.DAILY, repairs.DAILY_HELD_BACK),
        ("monthly", repairs.MONTHLY, repairs.MONTHLY_HELD_BACK),
    ):
        rows = built[built.table_name == name]
        ids = [r.id for r in store.read(published).orderBy("id").select("id").collect()]
        assert ids == list(range(int(rows.published.sum())))
        held = store.read(held_back)
        assert held.count() == int((~rows.published).sum()) and held.where("first_failed_check IS NULL").isEmpty()

    before = {name: spark_rows(store.read(name)) for name in (repairs.DAILY, repairs.MONTHLY)}
    assert_same_rows(spark_rows(repairs.repair_and_publish(spark, tables_dir, root)), built)
    for name, rows in before.items():
        assert_same_rows(spark_rows(store.read(name)), rows)


def test_faults_are_repaired(spark):
    schema = "humidity double, pressure_millibars double, temperature_c double, wind_speed_kmh double"
    nan = float("nan")
    # Made-up faults: percentages, dead sensors, values out of range.
    raw = [(55.0, 0.0, 50.0, 150.0), (1.0, 1013.0, -50.5, -1.0), (100.5, None, None, 150.1), (-0.1, -0.0, 51.0, 0.0), (nan, 5.0, nan, nan)]
    got = [tuple(r) for r in repairs.repaired_readings(spark.createDataFrame(raw, schema)).collect()]
    assert got == [(0.55, None, 50.0, 150.0), (1.0, 1013.0, None, None), (None, None, None, None), (None, None, None, 0.0), (None, 5.0, None, None)]
