"""Analyses built on the clean readings and the rollups: climate views, per-station
profiles and data-quality evidence. Every job reads whole tables and aggregates on the
cluster; per-station windows run only over per-day rows, never over raw readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wxforge import config
from wxforge.functions import (
    compass_sector,
    utc_date,
    local_date_text,
    nan_to_null,
    observed_at,
    offset_minutes,
    season_of_month,
    wind_strength,
)
from wxforge.functions.weather import season_bounds
from wxforge.operators import cleaning, rollups
from wxforge.operators.quantiles import exact_medians
from wxforge.operators.sequence import with_previous
from wxforge.operators.topk import top_k
from wxforge.plans.core import clean_frame, readings, rollup_tables
from wxforge.session import join_small, read_table, store


def _stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "stations")


# ---------------------------------------------------------------- climate views


def wind_rose(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean readings per station, 16-point compass sector and wind-strength label."""
    clean = clean_frame(spark, tables_dir).where(F.col("wind_bearing_deg").isNotNull())
    return (
        clean.groupBy(
            "station_id",
            compass_sector("wind_bearing_deg").alias("sector"),
            wind_strength("wind_speed_kmh").alias("wind_strength"),
        )
        .agg(F.count(F.lit(1)).alias("readings"))
    )


def _calendar_monthly(clean: DataFrame) -> DataFrame:
    months = rollups.monthly_from_partials(rollups.day_partials(clean), calendar=True)
    return months.select(
        "station_id", "year", "month", *config.MONTHLY_MEANS.values(), "mode_precip_type"
    )


def calendar_monthly_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly means and unique precipitation mode per station and calendar month."""
    return _calendar_monthly(clean_frame(spark, tables_dir))


def network_monthly_climate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station network and month of year: stations, station-days and the mean of
    daily mean temperatures (each day weighs the same)."""
    daily, _ = rollup_tables(spark, tables_dir, ids=False)
    stations = _stations(spark, tables_dir).select("station_id", "network")
    joined = join_small(daily, stations, "station_id", "inner")
    return joined.groupBy("network", F.month("formatted_date").alias("month")).agg(
        F.countDistinct("station_id").alias("stations"),
        F.count(F.lit(1)).alias("station_days"),
        F.avg("avg_temperature_c").alias("avg_temperature_c"),
    )


def hottest_stations_by_month(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` stations with the highest mean temperature in each calendar month."""
    months = _calendar_monthly(clean_frame(spark, tables_dir)).where(
        F.col("avg_temperature_c").isNotNull()
    )
    best = top_k(
        months.select("year", "month", "station_id", "avg_temperature_c"),
        ["year", "month"],
        [F.col("avg_temperature_c").desc(), F.col("station_id").asc()],
        k,
    )
    return best.select("year", "month", "rank", "station_id", "avg_temperature_c")


def temperature_anomaly_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each day's mean temperature against the station's month-of-year mean."""
    daily, monthly = rollup_tables(spark, tables_dir, ids=False)
    month_means = monthly.select(
        "station_id", "month", F.col("avg_temperature_c").alias("month_mean_c")
    )
    return (
        daily.withColumn("month", F.month("formatted_date"))
        .join(month_means, ["station_id", "month"], "left")
        .select(
            "station_id",
            "formatted_date",
            "avg_temperature_c",
            "month_mean_c",
            (F.col("avg_temperature_c") - F.col("month_mean_c")).alias("anomaly_c"),
        )
    )


def rolling_7day_temperature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seven-calendar-day moving average of daily mean temperature per station."""
    daily, _ = rollup_tables(spark, tables_dir, ids=False)
    day = F.unix_date("formatted_date")
    window = Window.partitionBy("station_id").orderBy(day).rangeBetween(-6, 0)
    return daily.select(
        "station_id",
        "formatted_date",
        F.avg("avg_temperature_c").over(window).alias("rolling_avg_temperature_c"),
        F.count(F.lit(1)).over(window).cast("int").alias("days_in_window"),
    )


def day_over_day_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change in daily mean temperature from each station's previous reported day."""
    daily, _ = rollup_tables(spark, tables_dir, ids=False)
    days = daily.select("station_id", "formatted_date", "avg_temperature_c")
    prev = with_previous(days, ["station_id"], "formatted_date", ["formatted_date", "avg_temperature_c"])
    return prev.select(
        "station_id",
        "formatted_date",
        F.col("previous_formatted_date").alias("previous_date"),
        F.datediff("formatted_date", "previous_formatted_date").alias("gap_days"),
        (F.col("avg_temperature_c") - F.col("previous_avg_temperature_c")).alias("temperature_change_c"),
    )


def seasonal_outlier_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station and season: days, seasonal-outlier days and their share."""
    daily, _ = rollup_tables(spark, tables_dir, ids=False)
    season = season_of_month(F.month("formatted_date"))
    lo, hi = season_bounds(season)
    t = F.col("avg_temperature_c")
    return (
        daily.groupBy("station_id", season.alias("season"))
        .agg(
            F.count(F.lit(1)).alias("days"),
            F.count_if((t < lo) | (t > hi)).alias("outlier_days"),
        )
        .withColumn("outlier_share", F.col("outlier_days") / F.col("days"))
    )


def wind_strength_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days per station in each daily wind-strength class (null label as its own class)."""
    daily, _ = rollup_tables(spark, tables_dir, ids=False)
    return daily.groupBy("station_id", "wind_strength").agg(F.count(F.lit(1)).alias("days"))


def daily_weather_enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily rows with their station's code, trimmed name, network and position."""
    daily, _ = rollup_tables(spark, tables_dir, ids=False)
    stations = _stations(spark, tables_dir).select(
        "station_id",
        "station_code",
        F.trim("station_name").alias("station_name"),
        "network",
        "latitude",
        "longitude",
    )
    return join_small(daily, stations, "station_id", "left").select(
        "station_id", "formatted_date", "station_code", "station_name", "network",
        "latitude", "longitude", "avg_temperature_c", "wind_strength",
    )


def normalised_precip_mode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly precipitation mode after trimming and lower-casing, beside the exact-text
    mode. Both come from one count per exact text, so the readings are read once."""
    clean = clean_frame(spark, tables_dir)
    keys = ["station_id", "month"]
    counts = clean.groupBy(*keys, "precip_type").agg(F.count(F.lit(1)).alias("_n")).persist()
    exact = rollups.unique_mode(counts, keys, "precip_type", "exact_mode_precip_type", weight="_n")
    norm = F.lower(F.trim("precip_type"))
    loose = rollups.unique_mode(counts, keys, F.when(norm != "", norm), "mode_precip_type", weight="_n")
    present = counts.select(*keys).distinct()
    return (
        present.join(loose, keys, "left")
        .join(exact, keys, "left")
        .select(*keys, "mode_precip_type", "exact_mode_precip_type")
    )


def precip_counts_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings per station, month of year and exact precipitation text, with shares."""
    clean = clean_frame(spark, tables_dir)
    counts = clean.groupBy("station_id", "month", "precip_type").agg(
        F.count(F.lit(1)).alias("readings")
    )
    total = F.sum("readings").over(Window.partitionBy("station_id", "month"))
    return counts.withColumn("share", F.col("readings") / total)


def daily_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station and UTC date: lowest and highest temperature, strongest wind and
    lowest visibility among clean readings."""
    clean = clean_frame(spark, tables_dir)
    return clean.groupBy("station_id", F.col("utc_date").alias("formatted_date")).agg(
        F.min("temperature_c").alias("min_temperature_c"),
        F.max("temperature_c").alias("max_temperature_c"),
        F.max("wind_speed_kmh").alias("max_wind_speed_kmh"),
        F.min("visibility_km").alias("min_visibility_km"),
    )


def local_date_daily_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily means by the station's local calendar date written in the time text."""
    raw = readings(spark, tables_dir)
    typed = cleaning.typed_readings(raw)
    filled = cleaning.fill_with_medians(typed).where(F.col("observed_at").isNotNull())
    keys = ["station_id", "observed_at"] + cleaning.VALUE_COLUMNS
    # A collapsed reading takes the local date of a spelling with a non-zero offset.
    preference = F.when(offset_minutes("formatted_date") != 0, 1).otherwise(0)
    readings_once = filled.groupBy(*keys).agg(
        F.max_by(local_date_text("formatted_date"), preference).alias("local_date")
    )
    return readings_once.groupBy("station_id", "local_date").agg(
        F.avg("temperature_c").alias("avg_temperature_c"),
        F.avg("humidity").alias("avg_humidity"),
        F.avg("wind_speed_kmh").alias("avg_wind_speed_kmh"),
        F.count(F.lit(1)).alias("readings"),
    )


def daily_weather_local_offsets(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """The daily table by each station's standard local date, for stations far from Greenwich.

    The offset comes from the station register; summer time and the offsets written in the
    readings don't matter. Stations that aren't registered count in UTC. Stores the table."""
    offsets = _stations(spark, tables_dir).groupBy("station_id").agg(F.max("utc_offset_minutes").alias("_offset"))
    clean = join_small(clean_frame(spark, tables_dir), offsets, "station_id", "left")
    shift = F.coalesce("_offset", F.lit(0)).cast("long") * 60_000_000
    local = F.timestamp_micros(F.unix_micros("observed_at") + shift)
    return store(rollups.daily_table(clean.withColumn("utc_date", utc_date(local))), "daily-weather-local", output_dir)


# ---------------------------------------------------------------- raw-data profiles


def duplicate_rate_by_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station: raw rows, exact copies, re-sends with a later arrival, and the same
    instant spelled another way.

    One chain of aggregations, each over the previous one's output: identical rows,
    then rows equal but for arrival, then rows equal but for arrival and time spelling.
    Counts are carried up the chain, so nothing is read twice or cached."""
    raw = readings(spark, tables_dir)
    every = ["station_id"] + config.READING_COLUMNS + ["ingested_at"]
    but_arrival = ["station_id"] + config.READING_COLUMNS
    values = ["station_id"] + [c for c in config.READING_COLUMNS if c != "formatted_date"]
    exact = raw.groupBy(*every).agg(F.count(F.lit(1)).alias("_n"))
    arrivals = exact.groupBy(*but_arrival).agg(
        F.sum("_n").alias("_rows"),
        F.sum(F.col("_n") - 1).alias("_exact"),
        F.count(F.lit(1)).alias("_arrivals"),
    )
    # Texts without a parseable time never collapse, so they keep their own group.
    instant = observed_at("formatted_date")
    spelling_key = F.when(instant.isNotNull(), F.unix_micros(instant).cast("string")).otherwise(
        F.concat(F.lit("text:"), F.coalesce("formatted_date", F.lit("")))
    )
    spellings = arrivals.groupBy(*values, spelling_key.alias("_instant")).agg(
        F.sum("_rows").alias("_rows"),
        F.sum("_exact").alias("_exact"),
        F.sum(F.col("_arrivals") - 1).alias("_resent"),
        F.count(F.lit(1)).alias("_spellings"),
    )
    return spellings.groupBy("station_id").agg(
        F.sum("_rows").alias("rows"),
        F.sum("_exact").cast("long").alias("exact_copies"),
        F.sum("_resent").cast("long").alias("resent_copies"),
        F.sum(F.col("_spellings") - 1).cast("long").alias("spelling_copies"),
    )


def null_profile_by_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing and NaN counts per station and raw reading column."""
    raw = readings(spark, tables_dir)
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in config.READING_COLUMNS:
        if c in config.MEASURE_COLUMNS:
            aggs.append(F.count_if(F.col(c).isNull() | F.isnan(c)).alias(f"m_{c}"))
            aggs.append(F.count_if(F.isnan(c)).alias(f"n_{c}"))
        else:
            aggs.append(F.count_if(F.col(c).isNull()).alias(f"m_{c}"))
            aggs.append(F.lit(0).cast("long").alias(f"n_{c}"))
    per_station = raw.groupBy("station_id").agg(*aggs)
    entries = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"m_{c}").alias("missing"),
                F.col(f"n_{c}").alias("nan_values"),
            )
            for c in config.READING_COLUMNS
        ]
    )
    return per_station.select("station_id", "rows", F.inline(entries)).select(
        "station_id", "column_name", "rows", "missing", "nan_values"
    )


def suspect_values_by_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station: raw readings the range checks would reject or that look like sentinels."""
    raw = readings(spark, tables_dir)
    p, h, w, v = (nan_to_null(c) for c in ["pressure_millibars", "humidity", "wind_speed_kmh", "visibility_km"])
    return raw.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(p == 0).alias("pressure_zero"),
        F.count_if(h > 1).alias("humidity_above_one"),
        F.count_if(w > 150).alias("wind_above_150"),
        F.count_if(v > 16.1).alias("visibility_above_16_1"),
    )


def conflicting_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station instants reported with two or more differing value combinations."""
    raw = readings(spark, tables_dir).withColumn("observed_at", observed_at("formatted_date"))
    values = [c for c in config.READING_COLUMNS if c != "formatted_date"]
    versions = (
        raw.where(F.col("observed_at").isNotNull())
        .groupBy("station_id", "observed_at", *values)
        .agg(
            F.count(F.lit(1)).alias("_copies"),
            F.min("ingested_at").alias("_first"),
            F.max("ingested_at").alias("_last"),
        )
    )
    return (
        versions.groupBy("station_id", "observed_at")
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.sum("_copies").alias("copies"),
            F.min("_first").alias("first_ingested_at"),
            F.max("_last").alias("last_ingested_at"),
        )
        .where(F.col("versions") >= 2)
    )


def latest_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most recently arrived version of each station instant (an upsert by key)."""
    raw = readings(spark, tables_dir).withColumn("observed_at", observed_at("formatted_date"))
    values = [c for c in config.READING_COLUMNS if c != "formatted_date"] + ["ingested_at"]
    latest = (
        raw.where(F.col("observed_at").isNotNull())
        .groupBy("station_id", "observed_at")
        .agg(F.max_by(F.struct(*values), "ingested_at").alias("_row"))
    )
    return latest.select("station_id", "observed_at", "_row.*")


def orphan_station_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings whose station id is missing from the station register."""
    raw = readings(spark, tables_dir)
    registered = _stations(spark, tables_dir).select("station_id")
    orphans = join_small(raw, registered, "station_id", "left_anti")
    ts = observed_at("formatted_date")
    return orphans.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min(ts).alias("first_observed_at"),
        F.max(ts).alias("last_observed_at"),
    )


def station_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per registered station: clean rows, period covered, days with data and readings
    dated before the station opened."""
    stations = _stations(spark, tables_dir)
    clean = clean_frame(spark, tables_dir)
    opened = stations.select("station_id", "opened_on")
    with_opening = join_small(clean, opened, "station_id", "inner")
    activity = with_opening.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("clean_rows"),
        F.min("observed_at").alias("first_observed_at"),
        F.max("observed_at").alias("last_observed_at"),
        F.countDistinct("utc_date").alias("days_with_data"),
        F.count_if(F.col("utc_date") < F.col("opened_on")).alias("rows_before_opening"),
    )
    return stations.join(activity, "station_id", "left").select(
        "station_id",
        "station_code",
        F.trim("station_name").alias("station_name"),
        F.coalesce("clean_rows", F.lit(0)).cast("long").alias("clean_rows"),
        "first_observed_at",
        "last_observed_at",
        F.coalesce("days_with_data", F.lit(0)).cast("long").alias("days_with_data"),
        F.coalesce("rows_before_opening", F.lit(0)).cast("long").alias("rows_before_opening"),
    )


def offset_mismatch_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw readings whose written offset is neither the station's standard offset nor,
    where it keeps summer time, one hour more."""
    raw = readings(spark, tables_dir)
    stations = _stations(spark, tables_dir).select("station_id", "utc_offset_minutes", "observes_dst")
    timed = raw.where(observed_at("formatted_date").isNotNull()).select(
        "station_id", "formatted_date", offset_minutes("formatted_date").alias("offset_minutes")
    )
    joined = join_small(timed, stations, "station_id", "inner")
    expected = F.when(
        F.col("observes_dst"),
        F.array(F.col("utc_offset_minutes"), F.col("utc_offset_minutes") + 60),
    ).otherwise(F.array(F.col("utc_offset_minutes")))
    return (
        joined.withColumn("expected_minutes", expected)
        .where(~F.array_contains("expected_minutes", F.col("offset_minutes")))
        .select("station_id", "formatted_date", "offset_minutes", "expected_minutes")
    )


def station_day_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station and UTC day: distinct readings, hours with data and hours missing."""
    clean = clean_frame(spark, tables_dir)
    hour = F.floor(F.pmod(F.unix_seconds("observed_at"), F.lit(86400)) / 3600)
    instants = clean.select("station_id", "utc_date", "observed_at").distinct()
    return (
        instants.groupBy("station_id", "utc_date")
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.countDistinct(hour).cast("int").alias("hours_with_data"),
        )
        .withColumn("missing_hours", (F.lit(24) - F.col("hours_with_data")).cast("int"))
    )


def reporting_gaps(spark: SparkSession, tables_dir: str, min_gap_hours: float = 6.0) -> DataFrame:
    """Gaps longer than ``min_gap_hours`` between a station's consecutive clean readings."""
    clean = clean_frame(spark, tables_dir)
    instants = clean.select("station_id", "observed_at").distinct()
    prev = with_previous(instants, ["station_id"], "observed_at", ["observed_at"])
    hours = (F.unix_micros("observed_at") - F.unix_micros("previous_observed_at")) / 3.6e9
    return (
        prev.where(hours > min_gap_hours)
        .select(
            "station_id",
            F.col("previous_observed_at").alias("gap_start"),
            F.col("observed_at").alias("gap_end"),
            hours.alias("gap_hours"),
        )
    )


def arrival_delay_by_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How late readings arrive per station: exact median and maximum delay in seconds
    and counts of rows more than a day and more than 30 days late."""
    raw = readings(spark, tables_dir).withColumn("observed_at", observed_at("formatted_date"))
    micros = F.unix_micros("ingested_at") - F.unix_micros("observed_at")
    delays = raw.where(F.col("observed_at").isNotNull()).select(
        "station_id", F.floor(micros / 1_000_000).cast("long").alias("delay_s")
    )
    stats = delays.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.max("delay_s").alias("max_delay_s"),
        F.count_if(F.col("delay_s") > 86_400).alias("rows_late_1d"),
        F.count_if(F.col("delay_s") > 2_592_000).alias("rows_late_30d"),
    )
    medians = exact_medians(delays, ["station_id"], ["delay_s"])
    return stats.join(medians, "station_id", "left").select(
        "station_id",
        "rows",
        F.col("median_delay_s").alias("median_delay_s"),
        "max_delay_s",
        "rows_late_1d",
        "rows_late_30d",
    )


def run_status_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The load-run log summarised by normalised outcome."""
    runs = read_table(spark, tables_dir, "etl_runs")
    return runs.groupBy(F.lower(F.trim("status")).alias("status")).agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("attempt") > 1).alias("retries"),
        F.max("scheduled_for").alias("last_scheduled_for"),
        F.count_if(F.col("finished_at").isNull()).alias("unfinished"),
    )



def arrival_daily_means(raw: DataFrame, lateness_hours: float) -> DataFrame:
    """Daily mean temperature as the streaming daily table computes it: readings with a
    time, repeats except for arrival time counted once, NaN skipped, no filling. One mean is
    over all of them, one over those arriving within ``lateness_hours`` after the end of
    their UTC day. ``late_rows`` counts the rows arriving later, repeats included.

    Both means come from the same distinct readings, each with the way its copies arrived,
    so the readings are shuffled once."""
    ts = observed_at("formatted_date")
    values = [c for c in config.READING_COLUMNS if c != "formatted_date"]
    rows = raw.where(ts.isNotNull()).select(
        "station_id",
        ts.alias("observed_at"),
        F.col("formatted_date").alias("time_text"),
        *[nan_to_null(c).alias(c) if c in config.MEASURE_COLUMNS else F.col(c) for c in values],
        "ingested_at",
    )
    day = utc_date("observed_at")
    deadline = F.timestamp_seconds((F.unix_date(day).cast("long") + 1) * 86400 + int(lateness_hours * 3600))
    once = rows.groupBy("station_id", "observed_at", "time_text", *values).agg(
        F.bool_or(F.col("ingested_at") <= deadline).alias("on_time"),
        F.count_if(F.col("ingested_at") > deadline).alias("late_rows"),
    )
    return once.groupBy("station_id", day.alias("formatted_date")).agg(
        F.sum("late_rows").alias("late_rows"),
        F.avg("temperature_c").alias("avg_temperature_c_all"),
        F.avg(F.when(F.col("on_time"), F.col("temperature_c"))).alias("avg_temperature_c_on_time"),
    )


def late_row_impact(spark: SparkSession, tables_dir: str, lateness_hours: float = 48.0) -> DataFrame:
    """Per station-day with rows arriving after the lateness limit: how many, and the
    day's mean temperature with and without the limit, to choose the streaming limit.
    Rows without a station are counted, but have no mean."""
    days = arrival_daily_means(readings(spark, tables_dir), lateness_hours).where("late_rows > 0")
    means = ["avg_temperature_c_all", "avg_temperature_c_on_time"]
    return days.select(
        "station_id", "formatted_date", "late_rows",
        *[F.when(F.col("station_id").isNotNull(), F.col(c)).alias(c) for c in means],
    )
