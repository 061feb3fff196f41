"""The core job against its reference SQL, plus the rules that are easy to get wrong."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, duck, duck_rows, spark_rows
from wxforge.plans import core
from wxforge.plans.sql import sql_text

CORE_JOBS = [
    "clean_readings",
    "column_medians",
    "daily_weather",
    "monthly_weather",
    "observation_time_parse",
]


@pytest.mark.parametrize("name", CORE_JOBS)
def test_job_matches_reference_sql(spark, tables_dir, name):
    actual = spark_rows(getattr(core, name)(spark, tables_dir))
    expected = duck_rows(duck(tables_dir), sql_text(name))
    assert_same_rows(actual, expected)


def test_wind_speed_ms_within_a_tenth(spark, tables_dir):
    actual = spark_rows(core.wind_speed_ms(spark, tables_dir))
    expected = duck_rows(duck(tables_dir), sql_text("wind_speed_ms"))
    assert_same_rows(actual, expected, abs_tol=0.1 + 1e-9)


def test_wind_speed_ms_never_falls_as_speed_rises(spark, tables_dir):
    rows = (
        core.wind_speed_ms(spark, tables_dir)
        .where(F.col("wind_speed_ms").isNotNull())
        .select("wind_speed_kmh", "wind_speed_ms")
        .distinct()
        .orderBy("wind_speed_kmh")
        .collect()
    )
    values = [r.wind_speed_ms for r in rows]
    assert values == sorted(values)


def test_daily_ids_are_positions(spark, tables_dir):
    daily = core.daily_weather(spark, tables_dir).orderBy("station_id", "formatted_date")
    ids = [r.id for r in daily.select("id").collect()]
    assert ids == list(range(len(ids)))
