"""Publishing in spite of known sensor and unit faults: readings are repaired, and single
rows that still fail a check are held back instead of stopping both tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxforge import config
from wxforge.operators import cleaning, quality, rollups
from wxforge.plans.core import readings
from wxforge.plans.publishing import DAILY, MONTHLY, open_store
from wxforge.session import store

#: Tables of the rows held back, beside the published ones.
DAILY_HELD_BACK = "daily_held_back"
MONTHLY_HELD_BACK = "monthly_held_back"


def repaired_readings(raw: DataFrame) -> DataFrame:
    """Readings with percentages of humidity as shares, and impossible values missing:
    humidity beyond 0 to 100 %, no air pressure at all, temperature and wind out of range."""
    humidity = F.col("humidity")
    limits = {column: (low, high) for column, low, high in config.DAILY_RANGES}

    def possible(column: str):
        return F.when(F.col(column).between(*limits[config.DAILY_MEANS[column]]), F.col(column))

    return raw.withColumns(
        {
            "humidity": F.when((humidity > 1) & (humidity <= 100), humidity / 100).otherwise(possible("humidity")),
            "pressure_millibars": F.when(F.col("pressure_millibars") != 0, F.col("pressure_millibars")),
            "temperature_c": possible("temperature_c"),
            "wind_speed_kmh": possible("wind_speed_kmh"),
        }
    )


def with_first_failed_check(table: DataFrame, checks: list[quality.Check], first_order: int) -> DataFrame:
    """Adds ``first_failed_check``, the place in checking order of the first error check that
    the row itself fails; null if it passes all. Warnings don't count."""
    failed = [
        F.when(check.violation, F.lit(order))
        for order, check in enumerate(checks, first_order)
        if check.severity == quality.ERROR
    ]
    return table.withColumn("first_failed_check", F.coalesce(*failed))


def repair_and_publish(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Repair the readings, rebuild both tables and publish every row that passes the checks.

    Both published tables and the rows held back from each, with their first failed check,
    switch in one commit. The readings themselves stay as they are. Returns every row built
    and whether it was published."""
    published = open_store(spark, tables_dir, store_root)
    clean = cleaning.clean_readings(repaired_readings(readings(spark, tables_dir)))
    partials = store(rollups.day_partials(clean), "day-partials")
    daily_checks = quality.daily_checks()
    daily = store(with_first_failed_check(rollups.daily_from_partials(partials), daily_checks, 1), "checked-daily")
    monthly = store(
        with_first_failed_check(
            rollups.monthly_from_partials(partials), quality.monthly_checks(), 1 + len(daily_checks)
        ),
        "checked-monthly",
    )
    passes = F.col("first_failed_check").isNull()
    published.publish(
        {
            DAILY: rollups.with_daily_id(daily.where(passes).drop("first_failed_check")),
            MONTHLY: rollups.with_monthly_id(monthly.where(passes).drop("first_failed_check")),
            DAILY_HELD_BACK: daily.where(~passes),
            MONTHLY_HELD_BACK: monthly.where(~passes),
        }
    )

    def built(name: str, table: DataFrame, period, wind) -> DataFrame:
        return table.select(
            F.lit(name).alias("table_name"), "station_id", period.alias("period"), "avg_temperature_c", "avg_humidity",
            wind.alias("avg_wind_speed_kmh"), "avg_pressure_millibars", "first_failed_check", passes.alias("published"),
        )

    return built("daily", daily, F.date_format("formatted_date", "yyyy-MM-dd"), F.col("avg_wind_speed_kmh")).union(
        built("monthly", monthly, F.col("month").cast("string"), F.lit(None).cast("double"))
    )
