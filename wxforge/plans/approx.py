"""Cheaper, bounded-error answers and reproducible samples for exploring large data."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxforge import config
from wxforge.functions import nan_to_null, observed_at, utc_date
from wxforge.plans.core import clean_frame, readings
from wxforge.session import store

# percentile_approx's rank error is at most n / accuracy.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the HyperLogLog++ distinct counts.
DISTINCT_RSD = 0.01
# Size of the quantile sketches; their rank error is below half a percent.
SKETCH_SIZE = 800


def approx_temperature_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate temperature quartiles per station over clean readings (rank error at
    most n / 10,000), with the exact count of values."""
    clean = clean_frame(spark, tables_dir).where(F.col("temperature_c").isNotNull())
    q = F.percentile_approx("temperature_c", [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    return clean.groupBy("station_id").agg(F.count(F.lit(1)).alias("values"), q.alias("_q")).select(
        "station_id",
        "values",
        F.col("_q")[0].alias("p25_temperature_c"),
        F.col("_q")[1].alias("p50_temperature_c"),
        F.col("_q")[2].alias("p75_temperature_c"),
    )


def approx_station_medians(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate per-station medians of the three filled columns over all raw rows;
    one pass, bounded memory per station, rank error at most n / 10,000."""
    raw = readings(spark, tables_dir)
    return raw.groupBy("station_id").agg(
        *[
            F.percentile_approx(nan_to_null(c), 0.5, QUANTILE_ACCURACY).alias(f"median_{c}")
            for c in config.FILLED_COLUMNS
        ]
    )


def approx_reporting_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct UTC days with readings per station (HyperLogLog++)."""
    raw = readings(spark, tables_dir)
    ts = observed_at("formatted_date")
    return (
        raw.where(ts.isNotNull())
        .groupBy("station_id")
        .agg(F.approx_count_distinct(utc_date(ts), DISTINCT_RSD).alias("days_with_data"))
    )


def approx_daily_summary_top(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent daily summary texts with their counts.

    Texts can be thousands of characters long, so rows are counted by a 64-bit hash of
    the text: the shuffle moves 8-byte keys, and only the ``k`` winning hashes are turned
    back into text (a hash collision could only merge counts, which the bounds allow)."""
    raw = readings(spark, tables_dir).where(F.col("daily_summary").isNotNull())
    hashed = raw.select(F.xxhash64("daily_summary").alias("h"), "daily_summary")
    counts = hashed.groupBy("h").agg(F.count(F.lit(1)).alias("rows"))
    top = counts.orderBy(F.col("rows").desc(), F.col("h")).limit(k)
    texts = hashed.join(F.broadcast(top), "h").groupBy("h", "rows").agg(
        F.min("daily_summary").alias("daily_summary")
    )
    return texts.select("daily_summary", "rows")


def sample_fraction(df: DataFrame, fraction: float, seed: int, key_cols: list[str]) -> DataFrame:
    """Keep each row independently with probability ``fraction``, decided by a seeded
    hash of its key, so the same seed keeps the same rows however the data is split."""
    h = F.xxhash64(F.lit(seed), *key_cols)
    u = F.pmod(h, F.lit(1 << 53)) / float(1 << 53)
    return df.where(u < F.lit(fraction))


def sampled_readings(
    spark: SparkSession, tables_dir: str, fraction: float = 0.01, seed: int = 42
) -> DataFrame:
    """A reproducible ``fraction`` sample of clean readings from every station."""
    clean = clean_frame(spark, tables_dir)
    keys = ["station_id", "observed_at", "summary", "precip_type", "temperature_c",
            "apparent_temperature_c", "humidity", "wind_speed_kmh", "wind_bearing_deg",
            "visibility_km", "cloud_cover", "pressure_millibars", "daily_summary"]
    return sample_fraction(clean, fraction, seed, keys).select(
        "station_id", "observed_at", "temperature_c", "humidity", "wind_speed_kmh"
    )


def daily_temperature_sketches(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """One small quantile sketch of the clean temperatures per station and UTC date, stored.

    Sketches merge without reading the readings again, so they answer for any period."""
    sketch = F.kll_sketch_agg_double("temperature_c", SKETCH_SIZE).alias("sketch")
    measured = clean_frame(spark, tables_dir).where(F.col("temperature_c").isNotNull())
    return store(measured.groupBy("station_id", "utc_date").agg(sketch), "temperature-sketches", output_dir)


def quantiles_of_periods(sketches: DataFrame, periods: Sequence[tuple[date, date]]) -> DataFrame:
    """Count and 10, 50 and 90 % quantiles of temperature per station for each period, a first
    and a last UTC date, from stored daily ``sketches`` alone. Periods may overlap; each one's
    answer is the same whatever others are asked for."""
    asked = sketches.sparkSession.createDataFrame(sorted(set(periods)), "first_date date, last_date date")
    merged = (
        sketches.join(F.broadcast(asked), F.col("utc_date").between(F.col("first_date"), F.col("last_date")))
        .groupBy("first_date", "last_date", "station_id")
        .agg(F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"))
    )
    return merged.select(
        "first_date",
        "last_date",
        "station_id",
        F.kll_sketch_get_n_double("sketch").alias("values"),
        *[F.kll_sketch_get_quantile_double("sketch", F.lit(q / 100)).alias(f"p{q}_temperature_c") for q in (10, 50, 90)],
    )


def any_period_quantiles(
    spark: SparkSession, tables_dir: str, periods: Sequence[tuple[date, date]] | None = None
) -> DataFrame:
    """Temperature quantiles per station for each year from 2006 to 2016 and for all of them,
    or for the given periods. The rank error is below 1 % of a period's values."""
    years = [(date(y, 1, 1), date(y, 12, 31)) for y in range(2006, 2017)]
    return quantiles_of_periods(daily_temperature_sketches(spark, tables_dir), periods or [*years, (years[0][0], years[-1][1])])
