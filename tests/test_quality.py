"""Checks and outlier reports against their reference SQL, and the gate behaviour."""

from __future__ import annotations

import pytest
from wxforge.operators import quality
from wxforge.plans import quality as plans

JOBS = [
    "validation_report",
    "validation_report_by_station",
    "wind_speed_outliers",
    "seasonal_outliers_daily",
    "seasonal_outliers_monthly",
    "all_outliers",
    "outlier_samples",
    "station_publish_blockers",
]


def test_report_has_21_checks_in_order(spark, tables_dir):
    rows = plans.validation_report(spark, tables_dir).orderBy("check_order").collect()
    assert [r.check_order for r in rows] == list(range(1, 22))
    assert [r.table_name for r in rows] == ["daily"] * 12 + ["monthly"] * 9


def test_gates_raise_on_first_failed_check(spark):
    # Made-up daily and monthly rows: one missing visibility, one humidity out of range.
    daily = spark.createDataFrame(
        [("2006-01-01", 1.0, 1.0, 0.5, 10.0, None, 1000.0), ("2006-01-02", 60.0, 1.0, 2.0, 10.0, 10.0, 1000.0)],
        "formatted_date string, avg_temperature_c double, avg_apparent_temperature_c double, "
        "avg_humidity double, avg_wind_speed_kmh double, avg_visibility_km double, avg_pressure_millibars double",
    ).selectExpr("cast(formatted_date as date) as formatted_date", "* except (formatted_date)")
    monthly = spark.createDataFrame(
        [(1, 1.0, 1.0, 0.5, 10.0, 1000.0)],
        "month int, avg_temperature_c double, avg_apparent_temperature_c double, avg_humidity double, "
        "avg_visibility_km double, avg_pressure_millibars double",
    )
    report = quality.validation_report(daily, monthly)
    by_order = {r.check_order: r.violations for r in report.collect()}
    assert by_order[6] == 1 and by_order[8] == 1 and by_order[9] == 1
    with pytest.raises(quality.ValidationError, match="check 6"):
        quality.enforce_gates(report)


def test_value_on_bound_passes_and_beyond_fails(spark):
    rows = [("2006-07-01", 50.0), ("2006-07-02", 50.01)]
    daily = spark.createDataFrame(rows, "d string, t double").selectExpr(
        "cast(d as date) as formatted_date", "t as avg_temperature_c", "t as avg_apparent_temperature_c",
        "0.5 as avg_humidity", "150.0 as avg_wind_speed_kmh", "10.0 as avg_visibility_km",
        "1000.0 as avg_pressure_millibars",
    )
    monthly = daily.limit(0).selectExpr(
        "7 as month", "avg_temperature_c", "avg_apparent_temperature_c", "avg_humidity",
        "avg_visibility_km", "avg_pressure_millibars",
    )
    by_order = {r.check_order: r.violations for r in quality.validation_report(daily, monthly).collect()}
    assert by_order[8] == 1  # 50.01 only
    assert by_order[10] == 0 and by_order[11] == 0  # 150 is on the bound, not above it
    assert by_order[12] == 1
    assert all(by_order[o] == 0 for o in range(13, 22))  # empty monthly table passes


def test_validate_fails_the_run_naming_the_first_failed_gate(spark, tables_dir):
    rows = plans.validation_report(spark, tables_dir).collect()
    first = quality.first_failed_gate(rows)
    if first is None:
        assert plans.validate(spark, tables_dir).count() == 21
    else:
        with pytest.raises(quality.ValidationError, match=f"check {first} "):
            plans.validate(spark, tables_dir)
