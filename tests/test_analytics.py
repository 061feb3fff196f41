"""Analyses against their reference SQL."""

from __future__ import annotations

import pytest

from tests.conftest import assert_one_of_tied, duck, duck_rows, spark_rows
from wxforge.plans import analytics
from wxforge.plans.sql import sql_text

JOBS = [
    "wind_rose",
    "calendar_monthly_weather",
    "network_monthly_climate",
    "hottest_stations_by_month",
    "temperature_anomaly_daily",
    "rolling_7day_temperature",
    "day_over_day_change",
    "seasonal_outlier_rates",
    "wind_strength_distribution",
    "daily_weather_enriched",
    "normalised_precip_mode",
    "precip_counts_monthly",
    "daily_extremes",
    "local_date_daily_weather",
    "duplicate_rate_by_station",
    "null_profile_by_station",
    "suspect_values_by_station",
    "conflicting_readings",
    "orphan_station_readings",
    "station_activity",
    "offset_mismatch_readings",
    "station_day_coverage",
    "reporting_gaps",
    "arrival_delay_by_station",
    "run_status_summary",
]


def test_latest_readings_take_a_latest_version(spark, tables_dir):
    con = duck(tables_dir)
    actual = spark_rows(analytics.latest_readings(spark, tables_dir))
    expected = duck_rows(con, sql_text("latest_readings"))
    candidates = duck_rows(con, "SELECT * EXCLUDE (formatted_date, offset_minutes) FROM (" + sql_text("timed_readings") + ")")
    assert_one_of_tied(actual, expected, candidates, ["station_id", "observed_at"], "ingested_at")
