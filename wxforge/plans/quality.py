"""Validation and outlier reports over the daily and monthly tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wxforge import config
from wxforge.operators import quality
from wxforge.plans.core import rollup_tables

SAMPLE_SIZE = 5
log = logging.getLogger(__name__)


def validation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The seven checks over the daily then monthly table: 21 rows, one per
    check and column, with violation counts; error checks are the publishing gates."""
    daily, monthly = rollup_tables(spark, tables_dir, ids=False)
    return quality.validation_report(daily, monthly)


def validate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The validation step of the job: the report when every gate passes; otherwise the
    run fails with ``ValidationError`` naming the first failed check in check order.
    Nothing stored is changed either way."""
    report = validation_report(spark, tables_dir).persist()
    quality.enforce_gates(report)
    return report


def validation_report_by_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same 21 checks on each station's rows, to see which stations block publishing."""
    daily, monthly = rollup_tables(spark, tables_dir, ids=False)
    return quality.validation_report_by(daily, monthly, ["station_id"])


def station_publish_blockers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stations whose own rows fail an error check: the first failed check in check order,
    its violations, and how many error checks fail in all, to chase the stations that
    stop a full publish."""
    daily, monthly = rollup_tables(spark, tables_dir, ids=False)
    per_station = quality.validation_report_by(daily, monthly, ["station_id"])
    failed = per_station.where((F.col("severity") == quality.ERROR) & (F.col("violations") > 0))
    first = failed.groupBy("station_id").agg(
        F.min_by(F.struct("check_order", "table_name", "check_name", "column_name", "violations"), "check_order").alias("f"),
        F.count(F.lit(1)).cast("long").alias("failed_checks"),
    )
    return first.select(
        "station_id",
        F.col("f.check_order").alias("first_failed_check"),
        F.col("f.table_name").alias("table_name"),
        F.col("f.check_name").alias("check_name"),
        F.col("f.column_name").alias("column_name"),
        F.col("f.violations").alias("violations"),
        "failed_checks",
    )


def wind_speed_outliers(
    spark: SparkSession, tables_dir: str, threshold: float = config.WIND_WARNING_KMH
) -> DataFrame:
    """Days whose mean wind speed is strictly above the high-wind threshold."""
    daily, _ = rollup_tables(spark, tables_dir, ids=False)
    return quality.wind_outliers(daily, threshold)


def seasonal_outliers_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days whose mean temperature lies strictly outside their season's range."""
    daily, _ = rollup_tables(spark, tables_dir, ids=False)
    return quality.seasonal_outliers(daily, "formatted_date", F.month("formatted_date"))


def seasonal_outliers_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month-of-year rows whose mean temperature lies strictly outside their season's range."""
    _, monthly = rollup_tables(spark, tables_dir, ids=False)
    return quality.seasonal_outliers(monthly, "month", F.col("month"))


def _findings(daily: DataFrame, monthly: DataFrame) -> list[tuple[str, str, DataFrame]]:
    """(check_name, table_name, rows with station_id, period, value and report-order keys)."""
    wind = quality.wind_outliers(daily).select(
        "station_id",
        F.date_format("formatted_date", "yyyy-MM-dd").alias("period"),
        F.col("avg_wind_speed_kmh").alias("value"),
        F.lit(0).alias("_o1"),
        F.col("formatted_date").cast("string").alias("_o2"),
    )
    dseason = quality.seasonal_candidates_ordered(daily, "formatted_date", F.month("formatted_date")).select(
        "station_id",
        F.date_format("formatted_date", "yyyy-MM-dd").alias("period"),
        F.col("avg_temperature_c").alias("value"),
        F.col("_season_order").alias("_o1"),
        F.col("formatted_date").cast("string").alias("_o2"),
    )
    mseason = quality.seasonal_candidates_ordered(monthly, "month", F.col("month")).select(
        "station_id",
        F.col("month").cast("string").alias("period"),
        F.col("avg_temperature_c").alias("value"),
        F.col("_season_order").alias("_o1"),
        F.lpad(F.col("month").cast("string"), 2, "0").alias("_o2"),
    )
    return [
        ("daily_wind", "daily", wind),
        ("daily_seasonal", "daily", dseason),
        ("monthly_seasonal", "monthly", mseason),
    ]


def all_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every warning finding from every check and both tables in one list."""
    daily, monthly = rollup_tables(spark, tables_dir, ids=False)
    parts = [
        rows.select(
            F.lit(check).alias("check_name"), F.lit(table).alias("table_name"),
            "station_id", "period", "value",
        )
        for check, table, rows in _findings(daily, monthly)
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def outlier_samples(spark: SparkSession, tables_dir: str, size: int = SAMPLE_SIZE) -> DataFrame:
    """Per warning check: the first ``size`` outliers in report order and the full count,
    as the job logs them (the first in order, not the most extreme)."""
    return sample_outliers(*rollup_tables(spark, tables_dir, ids=False), size)


def sample_outliers(daily: DataFrame, monthly: DataFrame, size: int = SAMPLE_SIZE) -> DataFrame:
    samples, totals = None, None
    for check, _, rows in _findings(daily, monthly):
        order = [F.col("_o1"), F.col("station_id"), F.col("_o2")]
        first = rows.orderBy(*order).limit(size).withColumn("check_name", F.lit(check))
        ranked = first.withColumn(
            "sample_rank", F.row_number().over(Window.partitionBy("check_name").orderBy(*order)).cast("int")
        )
        count = rows.agg(F.count(F.lit(1)).alias("total_count")).withColumn("check_name", F.lit(check))
        samples = ranked if samples is None else samples.unionByName(ranked)
        totals = count if totals is None else totals.unionByName(count)
    return samples.join(F.broadcast(totals), "check_name").select(
        "check_name", "sample_rank", "station_id", "period", "value", "total_count"
    )


def log_outliers(daily: DataFrame, monthly: DataFrame) -> None:
    """Logs each warning check's number of outliers and the first few; never stops a run."""
    found: dict[str, list] = {"daily_wind": [], "daily_seasonal": [], "monthly_seasonal": []}
    for row in sample_outliers(daily, monthly).orderBy("check_name", "sample_rank").collect():
        found[row.check_name].append(row)
    for check, rows in found.items():
        first = "; ".join(f"{r.station_id} {r.period} {r.value:.1f}" for r in rows)
        log.log(logging.WARNING if rows else logging.INFO, "%s: %d outliers %s", check, rows[0].total_count if rows else 0, first)
