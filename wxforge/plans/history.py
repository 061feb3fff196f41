"""Jobs that follow readings through time: a temperature series without holes, and every
version of a station-day's mean temperature as later loads changed it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wxforge.functions import nan_to_null, observed_at, utc_date
from wxforge.operators.cleaning import VALUE_COLUMNS
from wxforge.operators.sequence import with_previous
from wxforge.plans.core import readings
from wxforge.session import join_small, read_table

LONGEST_BRIDGE_HOURS = 6
#: Hours of a gap that are listed at once, so that a silence of centuries fits in memory.
BLOCK_HOURS = 10_000


def regular_hourly_temperature(
    spark: SparkSession, tables_dir: str, longest_bridge: int = LONGEST_BRIDGE_HOURS
) -> DataFrame:
    """An unbroken hourly temperature series per station.

    Each UTC hour from a station's first measured one to its last has a row. Hours between
    two measured ones that are at most ``longest_bridge`` apart lie on the straight line
    between them; in longer gaps the temperature stays missing. Only measured hours are put
    in order, spread over tasks by station and time, and each one adds the gap before it.
    """
    raw = readings(spark, tables_dir)
    once = raw.select(
        "station_id", observed_at("formatted_date").alias("at"), nan_to_null("temperature_c").alias("temperature_c")
    ).dropna(subset=["at", "temperature_c"]).distinct()
    hour = F.floor(F.unix_micros("at") / F.lit(3_600_000_000)).alias("hour")
    measured = once.groupBy("station_id", hour).agg(F.avg("temperature_c").alias("temperature_c"))
    linked = with_previous(measured, ["station_id"], "hour", ["hour", "temperature_c"])

    before, last = F.col("previous_hour"), F.col("hour")
    blocks = F.sequence(F.coalesce(before + 1, last), last, F.lit(BLOCK_HOURS).cast("long"))
    listed = linked.withColumn("_from", F.explode(blocks)).withColumn(
        "_hour", F.explode(F.sequence("_from", F.least(F.col("_from") + BLOCK_HOURS - 1, last)))
    )
    share = (F.col("_hour") - before) / (last - before)
    on_line = F.col("previous_temperature_c") + (F.col("temperature_c") - F.col("previous_temperature_c")) * share
    is_measured, bridged = F.col("_hour") == last, last - before <= longest_bridge
    return listed.select(
        "station_id",
        F.timestamp_seconds(F.col("_hour") * 3600).alias("hour"),
        F.when(is_measured, F.col("temperature_c")).when(bridged, on_line).alias("temperature_c"),
        F.when(is_measured, "measured").when(bridged, "interpolated").otherwise("missing").alias("source"),
    )


def _load_intervals(runs: DataFrame) -> DataFrame:
    """What each successful run loaded: arrivals after the mark of the run before it (``after``,
    null for the first run) up to its own ``mark``, one row per UTC day (``day``) they touch.

    The log has a row per run, so ordering it in one task is cheap."""
    marks = (
        runs.where((F.lower(F.trim("status")) == "success") & F.col("high_water_mark").isNotNull())
        .groupBy(F.col("high_water_mark").alias("mark"))
        .agg(F.min("run_id").alias("run_id"))
        .withColumn("after", F.lag("mark").over(Window.orderBy("mark")))
    )
    days = F.sequence(F.unix_date(utc_date(F.coalesce("after", "mark"))), F.unix_date(utc_date(F.col("mark"))))
    return marks.withColumn("day", F.explode(days))


def daily_mean_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each station-day's mean temperature, with the time it was valid.

    A reading counts from the first successful run whose high-water mark covers its arrival.
    Rows that differ only in arrival or in how their time is spelled are one reading. The
    run is looked up by the arrival's day, so readings meet only one or two runs each, and
    versions are summed up from one row per station-day and run.
    """
    loads = _load_intervals(read_table(spark, tables_dir, "etl_runs"))
    first_day = loads.agg(F.min("day")).first()[0]
    once = (
        readings(spark, tables_dir)
        .withColumn("observed_at", observed_at("formatted_date"))
        .where(F.col("observed_at").isNotNull())
        .groupBy("station_id", "observed_at", *VALUE_COLUMNS)
        .agg(F.min("ingested_at").alias("arrived"))
        .select(
            "station_id",
            utc_date(F.col("observed_at")).alias("formatted_date"),
            nan_to_null("temperature_c").alias("t"),
            "arrived",
            # Arrivals before the log's first day belong to its first run.
            F.greatest(F.unix_date(utc_date(F.col("arrived"))), F.lit(first_day)).alias("day"),
        )
    )
    in_load = (F.col("arrived") <= F.col("mark")) & (F.col("after").isNull() | (F.col("arrived") > F.col("after")))
    per_load = (
        join_small(once, loads, "day", "inner")
        .where(in_load)
        .groupBy("station_id", "formatted_date", "mark", "run_id")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("t").alias("total"), F.count("t").alias("n_t"))
    )
    by_mark = Window.partitionBy("station_id", "formatted_date").orderBy("mark")
    so_far = by_mark.rowsBetween(Window.unboundedPreceding, 0)
    known = F.sum("n_t").over(so_far)
    return per_load.select(
        "station_id",
        "formatted_date",
        F.row_number().over(by_mark).alias("version"),
        "run_id",
        F.col("mark").alias("valid_from"),
        F.lead("mark").over(by_mark).alias("valid_to"),
        F.sum("n").over(so_far).alias("readings"),
        F.when(known > 0, F.sum("total").over(so_far) / known).alias("avg_temperature_c"),
    )
