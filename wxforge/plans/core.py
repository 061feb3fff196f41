"""The core weather job: clean readings, the daily table and the month-of-year table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxforge import config
from wxforge.functions import kmh_to_ms, observed_at, offset_minutes, utc_date
from wxforge.operators import cleaning, rollups
from wxforge.operators.quantiles import exact_medians
from wxforge.session import read_table, store

CLEAN_COLUMNS = (
    ["station_id", "observed_at"] + cleaning.VALUE_COLUMNS + ["utc_date", "month"]
)


def readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "weather_hourly")


def clean_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean readings as a lazy DataFrame (not stored)."""
    return cleaning.clean_readings(readings(spark, tables_dir)).select(*CLEAN_COLUMNS)


def clean_readings(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Parse times to UTC, fill three measures with per-station exact medians and drop
    repeated readings; stores and returns the clean readings table."""
    return store(clean_frame(spark, tables_dir), "clean_readings", output_dir)


def rollup_tables(
    spark: SparkSession, tables_dir: str, ids: bool = True
) -> tuple[DataFrame, DataFrame]:
    """Daily and monthly tables from one shared, stored clean-readings pass.

    Without ``ids`` the positional id is skipped, for consumers that never read it.
    """
    # The per-day partial sums are small next to the readings. They are stored before both
    # tables branch off, so the branches never recompute the readings.
    partials = store(rollups.day_partials(clean_frame(spark, tables_dir)), "day-partials")
    daily = rollups.daily_from_partials(partials)
    monthly = rollups.monthly_from_partials(partials)
    if ids:
        return rollups.with_daily_id(daily), rollups.with_monthly_id(monthly)
    return daily, monthly


def daily_weather(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """One row per station and UTC date: six means, the wind-strength label and a
    positional id in (station_id, formatted_date) order; stores the daily table."""
    daily, _ = rollup_tables(spark, tables_dir, ids=False)
    return store(rollups.with_daily_id(daily), "daily_weather", output_dir)


def monthly_weather(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """One row per station and month of year (all years pooled): five means, the unique
    most common precipitation type and a positional id; stores the monthly table."""
    _, monthly = rollup_tables(spark, tables_dir, ids=False)
    return store(rollups.with_monthly_id(monthly), "monthly_weather", output_dir)


def column_medians(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact per-station medians of the three filled columns over all raw rows."""
    raw = readings(spark, tables_dir)
    stations = raw.select("station_id").distinct()
    medians = exact_medians(raw, ["station_id"], config.FILLED_COLUMNS)
    return stations.join(medians, "station_id", "left").select(
        "station_id", *[f"median_{c}" for c in config.FILLED_COLUMNS]
    )


def observation_time_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each reading's local time text as a UTC instant, UTC date, month and offset."""
    raw = readings(spark, tables_dir)
    ts = observed_at("formatted_date")
    return raw.select(
        "station_id",
        "formatted_date",
        ts.alias("observed_at"),
        utc_date(ts).alias("utc_date"),
        F.month(utc_date(ts)).alias("month"),
        offset_minutes("formatted_date").alias("offset_minutes"),
    )


def wind_speed_ms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each reading's wind speed in m/s rounded to one decimal."""
    raw = readings(spark, tables_dir)
    return raw.select(
        "station_id",
        "formatted_date",
        "wind_speed_kmh",
        kmh_to_ms("wind_speed_kmh").alias("wind_speed_ms"),
    )
