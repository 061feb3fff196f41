"""Publishing jobs: gated full refresh, per-station publishing, upserts, diffs against
the published tables, incremental refresh after late arrivals, and CSV export.

The published tables live in a ``PublishedStore``; by default a fresh store under the
shared folder that starts from the earlier tables in ``tables_dir`` (read in place).
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxforge import config
from wxforge.functions import observed_at, same_double, utc_date
from wxforge.operators import cleaning, quality, rollups
from wxforge.operators.ordering import with_ordered_id
from wxforge.operators.quantiles import exact_medians
from wxforge.plans.core import readings, rollup_tables
from wxforge.plans.landing import ingest, ingest_files
from wxforge.plans.quality import log_outliers
from wxforge.sinks.csv import csv_line, write_sorted_csv
from wxforge.sinks.published import PublishedStore
from wxforge.sources.files import landed_files_from_folder
from wxforge.session import join_small, new_work_dir, read_table, store, table_path

DAILY = "daily_published"
MONTHLY = "monthly_published"
DAILY_KEY = ["station_id", "formatted_date"]
MONTHLY_KEY = ["station_id", "month"]


def open_store(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> PublishedStore:
    """The publishing store at ``store_root`` (a fresh one by default), starting from the
    earlier published tables in ``tables_dir`` when it has no state yet."""
    store = PublishedStore(spark, store_root or new_work_dir(spark, "published"))
    store.adopt({DAILY: table_path(tables_dir, DAILY), MONTHLY: table_path(tables_dir, MONTHLY)})
    return store


def _outcome(spark: SparkSession, store: PublishedStore, published: bool, first_failed) -> DataFrame:
    rows = [
        (name, published, store.read(name).count(), first_failed)
        for name in (DAILY, MONTHLY)
    ]
    return spark.createDataFrame(
        rows, "table_name string, published boolean, row_count long, first_failed_check int"
    )


def publish_if_valid(
    spark: SparkSession, store: PublishedStore, daily: DataFrame, monthly: DataFrame
) -> DataFrame:
    """Validate both tables, then replace both published tables only if no gate fails."""
    first = _publish_checked(store, daily, monthly)
    return _outcome(spark, store, first is None, first)


def _publish_checked(store: PublishedStore, daily: DataFrame, monthly: DataFrame) -> int | None:
    """Logs outliers, then publishes both tables or returns the first failed check."""
    log_outliers(*(t.withColumnRenamed("station_code", "station_id") for t in (daily, monthly)))
    first = quality.first_failed_gate(quality.validation_report(daily, monthly).collect())
    if first is None:
        store.publish({DAILY: daily, MONTHLY: monthly})
    return first


def gated_publish(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """The whole job: build both rollups, validate them, and replace both published
    tables only when every error check passes; warnings never block."""
    store = open_store(spark, tables_dir, store_root)
    daily, monthly = rollup_tables(spark, tables_dir)
    return publish_if_valid(spark, store, daily, monthly)


def gated_publish_by_station(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Replace each station's published rows only when its own rows pass every error
    check; failing stations and stations without new rows keep their earlier rows."""
    published = open_store(spark, tables_dir, store_root)
    daily, monthly = rollup_tables(spark, tables_dir, ids=False)
    report = quality.validation_report_by(daily, monthly, ["station_id"])
    verdict = report.groupBy("station_id").agg(
        F.count_if((F.col("severity") == quality.ERROR) & (F.col("violations") > 0)).alias("_failed")
    )
    passing = store(verdict.where(F.col("_failed") == 0).select("station_id"), "passing-stations")
    old_daily, old_monthly = published.read(DAILY), published.read(MONTHLY)

    def merged(old: DataFrame, new: DataFrame, key: list[str]) -> DataFrame:
        kept = join_small(old.drop("id"), passing, "station_id", "left_anti")
        replaced = join_small(new, passing, "station_id", "left_semi")
        return with_ordered_id(kept.unionByName(replaced), key)

    published.publish({DAILY: merged(old_daily, daily, DAILY_KEY), MONTHLY: merged(old_monthly, monthly, MONTHLY_KEY)})
    counts_d = published.read(DAILY).groupBy("station_id").agg(F.count(F.lit(1)).alias("daily_rows"))
    counts_m = published.read(MONTHLY).groupBy("station_id").agg(F.count(F.lit(1)).alias("monthly_rows"))
    everyone = (
        readings(spark, tables_dir).select("station_id")
        .unionByName(old_daily.select("station_id"))
        .unionByName(old_monthly.select("station_id"))
        .distinct()
    )
    return (
        everyone.join(passing.withColumn("published", F.lit(True)), "station_id", "left")
        .join(counts_d, "station_id", "left")
        .join(counts_m, "station_id", "left")
        .select(
            "station_id",
            F.coalesce("published", F.lit(False)).alias("published"),
            F.coalesce("daily_rows", F.lit(0)).cast("long").alias("daily_rows"),
            F.coalesce("monthly_rows", F.lit(0)).cast("long").alias("monthly_rows"),
        )
    )


def landing_to_published(
    spark: SparkSession, tables_dir: str, store_root: str | None = None, export_dir: str | None = None
) -> DataFrame:
    """The full run from files: ingest landed files, build both rollups per station code,
    export them as CSV, validate, and publish both only if every gate passes."""
    published = open_store(spark, tables_dir, store_root)
    typed, _ = ingest(spark, tables_dir)
    daily, monthly = _file_rollups(typed)
    export(daily, monthly, export_dir or new_work_dir(spark, "export"))
    return publish_if_valid(spark, published, daily, monthly)


def _file_rollups(typed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Daily and monthly tables of readings from files, one series per station code."""
    series = ["station_code"]
    raw = typed.drop("observed_at", "source_path", "line_number")
    partials = store(rollups.day_partials(cleaning.clean_readings(raw, series), series), "day-partials")
    daily = rollups.with_daily_id(rollups.daily_from_partials(partials, series), series)
    monthly = rollups.with_monthly_id(rollups.monthly_from_partials(partials, series), series)
    return daily, monthly


def folder_to_sql_tables(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    """The whole job from a folder of CSV and ZIP files to the SQL tables ``daily_weather``
    and ``monthly_weather``.

    Both names are views of the published Parquet tables. They change together, and only
    when every gate passes; a failed run leaves them as they were. Returns the daily table as
    SQL reads it, with its month's mean temperature and precipitation type beside each day;
    no rows as long as nothing has been published."""
    typed, _ = ingest_files(landed_files_from_folder(spark, folder))
    daily, monthly = _file_rollups(typed)
    published = PublishedStore(spark, store_root or new_work_dir(spark, "published"))
    names = {DAILY: "daily_weather", MONTHLY: "monthly_weather"}
    if _publish_checked(published, daily, monthly) is None:
        for table, location in published.locations().items():
            spark.sql(f"CREATE OR REPLACE VIEW {names[table]} AS SELECT * FROM parquet.`{location}`")
    if all(spark.catalog.tableExists(name) for name in names.values()):
        daily, monthly = map(spark.table, names.values())
    else:
        daily, monthly = daily.limit(0), monthly.limit(0)
    months = monthly.select(
        "station_code", "month", F.col("avg_temperature_c").alias("month_avg_temperature_c"), "mode_precip_type"
    )
    return daily.withColumn("month", F.month("formatted_date")).join(months, ["station_code", "month"], "left").select(
        *daily.columns, "month_avg_temperature_c", "mode_precip_type"
    )


def export(daily: DataFrame, monthly: DataFrame, out_dir: str) -> dict[str, str]:
    """Write both tables as headed CSV in id order; returns the folder of each."""
    paths = {"daily_weather": f"{out_dir}/daily_weather", "monthly_weather": f"{out_dir}/monthly_weather"}
    write_sorted_csv(daily, paths["daily_weather"], ["id"])
    write_sorted_csv(monthly, paths["monthly_weather"], ["id"])
    return paths


def export_rollups_csv(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the daily and monthly tables as headed CSV files in key order, and return
    every written line with its number (1 is the header)."""
    daily, monthly = rollup_tables(spark, tables_dir)
    export(daily, monthly, out_dir or new_work_dir(spark, "export"))
    parts = []
    for name, df in (("daily_weather", daily), ("monthly_weather", monthly)):
        header = spark.createDataFrame([(name, 1, ",".join(df.columns))], "table_name string, line_number long, line string")
        body = df.select(
            F.lit(name).alias("table_name"),
            (F.col("id") + 2).cast("long").alias("line_number"),
            csv_line(df).alias("line"),
        )
        parts.append(header.unionByName(body))
    return parts[0].unionByName(parts[1])


def _diff(new: DataFrame, old: DataFrame, key: list[str], compared: list[str], text: set[str]) -> DataFrame:
    n = new.select(*key, *[F.col(c).alias(f"_n_{c}") for c in compared]).withColumn("_in_new", F.lit(True))
    o = old.select(*key, *[F.col(c).alias(f"_o_{c}") for c in compared]).withColumn("_in_old", F.lit(True))
    both = n.join(o, key, "full_outer")
    differs = []
    for c in compared:
        a, b = F.col(f"_n_{c}"), F.col(f"_o_{c}")
        same = a.eqNullSafe(b) if c in text else same_double(a, b)
        differs.append(F.when(~same, F.lit(c)))
    changed = F.filter(F.array(*differs), lambda x: x.isNotNull())
    in_new, in_old = F.col("_in_new").isNotNull(), F.col("_in_old").isNotNull()
    return both.select(
        *key,
        F.when(in_new & ~in_old, "added")
        .when(in_old & ~in_new, "removed")
        .when(F.size(changed) > 0, "changed")
        .otherwise("same")
        .alias("change"),
        F.when(in_new & in_old, changed).otherwise(F.array().cast("array<string>")).alias("changed_columns"),
    )


def daily_vs_published_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Added, removed, changed and unchanged station-days between a fresh daily build and
    the published daily table, with the columns that changed."""
    daily, _ = rollup_tables(spark, tables_dir, ids=False)
    old = read_table(spark, tables_dir, DAILY)
    compared = list(config.DAILY_MEANS.values()) + ["wind_strength"]
    return _diff(daily, old, DAILY_KEY, compared, {"wind_strength"})


def monthly_vs_published_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same comparison for the month-of-year table."""
    _, monthly = rollup_tables(spark, tables_dir, ids=False)
    old = read_table(spark, tables_dir, MONTHLY)
    compared = list(config.MONTHLY_MEANS.values()) + ["mode_precip_type"]
    return _diff(monthly, old, MONTHLY_KEY, compared, {"mode_precip_type"})


def merge_daily_published(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Upsert a fresh daily build into the published daily table by (station, date),
    keeping published rows the build lacks; ids are renumbered; the result replaces the
    published daily table."""
    store = open_store(spark, tables_dir, store_root)
    daily, _ = rollup_tables(spark, tables_dir, ids=False)
    merged = upsert(store.read(DAILY).drop("id"), daily, DAILY_KEY)
    table = with_ordered_id(merged, DAILY_KEY)
    store.publish({DAILY: table})
    return store.read(DAILY)


def upsert(old: DataFrame, new: DataFrame, key: list[str]) -> DataFrame:
    """Rows of ``new`` replace rows of ``old`` with the same key; other old rows stay."""
    kept = old.join(new.select(*key), key, "left_anti")
    return kept.unionByName(new.select(*old.columns))


DEFAULT_CUTOFF = dt.datetime(2016, 7, 1, tzinfo=dt.timezone.utc)


def _cutoff_literal(cutoff: dt.datetime):
    micros = int(cutoff.timestamp() * 1_000_000)
    return F.timestamp_micros(F.lit(micros))


def incremental_daily_refresh(
    spark: SparkSession, tables_dir: str, cutoff: dt.datetime = DEFAULT_CUTOFF, work_dir: str | None = None
) -> DataFrame:
    """Bring the daily table stored as of ``cutoff`` up to date with readings ingested
    after it, recomputing only the station-days late arrivals touch (and every day of a
    station whose fill medians changed). Equals a full rebuild, ids included."""
    raw = readings(spark, tables_dir)
    c = _cutoff_literal(cutoff)
    work = work_dir or new_work_dir(spark, "incremental")
    early = raw.where(F.col("ingested_at") <= c)
    stored_path = f"{work}/daily_as_of_cutoff"
    early_medians = store(exact_medians(early, ["station_id"], config.FILLED_COLUMNS), "early-medians")
    early_clean = cleaning.clean_readings(early, medians=early_medians)
    rollups.daily_table(early_clean).write.mode("errorifexists").parquet(stored_path)
    stored = spark.read.parquet(stored_path)

    # Without a late row, neither the days nor the medians of a station change.
    changed = store(raw.where(F.col("ingested_at") > c).select("station_id").distinct(), "changed-stations")
    typed = cleaning.typed_readings(raw.join(changed, "station_id", "left_semi"))
    new_medians = store(exact_medians(typed, ["station_id"], config.FILLED_COLUMNS), "new-medians")
    old_medians = early_medians.join(changed, "station_id", "left_semi")
    cols = [f"median_{k}" for k in config.FILLED_COLUMNS]
    moved = new_medians.alias("n").join(old_medians.alias("o"), "station_id", "full_outer").where(
        ~F.expr(" AND ".join(f"(n.{k} <=> o.{k})" for k in cols))
    ).select("station_id")
    late = typed.where((F.col("ingested_at") > c) & F.col("observed_at").isNotNull())
    touched_days = late.select("station_id", utc_date("observed_at").alias("formatted_date")).distinct()
    moved_days = typed.where(F.col("observed_at").isNotNull()).select(
        "station_id", utc_date("observed_at").alias("formatted_date")
    ).join(moved, "station_id", "left_semi")
    touched = store(moved_days.unionByName(touched_days).distinct(), "touched-days")

    affected = typed.withColumn("formatted_date", utc_date("observed_at")).join(
        touched, ["station_id", "formatted_date"], "left_semi"
    ).drop("formatted_date")
    filled = join_small(affected, new_medians, "station_id", "left").select(
        *[
            F.coalesce(F.col(k), F.col(f"median_{k}")).alias(k) if k in config.FILLED_COLUMNS else F.col(k)
            for k in affected.columns
        ]
    )
    redone = rollups.daily_rollup(cleaning.with_utc_keys(cleaning.drop_repeated_readings(filled)))
    merged = stored.drop("id").join(touched, DAILY_KEY, "left_anti").unionByName(redone.select(*stored.drop("id").columns))
    return with_ordered_id(merged, DAILY_KEY).select(
        "id", *DAILY_KEY, *config.DAILY_MEANS.values(), "wind_strength"
    )


RUN_LOG = "_runs"
RUN_SCHEMA = "published_version long, high_water_mark_us long"


def _last_successful_mark(spark: SparkSession, tables_dir: str, store: PublishedStore):
    """Latest high-water mark (epoch microseconds) of a successful run, from the load
    log and from runs this store has recorded itself; None when there is none."""
    runs = read_table(spark, tables_dir, "etl_runs")
    marks = runs.where(F.lower(F.trim("status")) == "success").select(
        F.unix_micros("high_water_mark").alias("m")
    )
    try:
        own = spark.read.schema(RUN_SCHEMA).json(f"{store.root}/{RUN_LOG}").select(
            F.col("high_water_mark_us").alias("m")
        )
        marks = marks.unionByName(own)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    return marks.agg(F.max("m")).collect()[0][0]


def pending_readings(raw: DataFrame, mark: int | None) -> DataFrame:
    """Readings that arrived after a high-water mark in epoch microseconds; all without one."""
    return raw if mark is None else raw.where(F.col("ingested_at") > F.timestamp_micros(F.lit(mark)))


def resume_after_stop(
    spark: SparkSession, tables_dir: str, store_root: str | None = None, apply: bool = True
) -> DataFrame:
    """Restart loading after a stopped or failed run.

    The restart point is the latest high-water mark of a successful run; runs left
    running or failed never move it. Readings that arrived after it touch some
    station-days: with ``apply`` those days (and their station-months) are recomputed
    into the published tables if they pass every gate, and only after that publish commits
    is a run recorded with the new high-water mark. After a crash or a failed gate the
    restart point is the same, and so are the published tables.
    Returns the touched station-days with their pending row counts."""
    published = open_store(spark, tables_dir, store_root)
    mark = _last_successful_mark(spark, tables_dir, published)
    raw = readings(spark, tables_dir)
    pending = pending_readings(raw, mark)
    ts = observed_at("formatted_date")
    touched = store(
        pending.where(ts.isNotNull())
        .groupBy("station_id", utc_date(ts).alias("formatted_date"))
        .agg(F.count(F.lit(1)).alias("new_rows"))
        .withColumn("resume_from", F.timestamp_micros(F.lit(mark).cast("long"))),
        "touched-days",
    )
    if apply and not touched.isEmpty() and _refresh_touched(spark, published, raw, touched):
        new_mark = pending.agg(F.max(F.unix_micros("ingested_at"))).collect()[0][0]
        record = spark.createDataFrame([(published.version(), new_mark)], RUN_SCHEMA)
        record.coalesce(1).write.mode("append").json(f"{published.root}/{RUN_LOG}")
    return touched


def _refresh_touched(spark: SparkSession, published: PublishedStore, raw: DataFrame, touched: DataFrame) -> bool:
    """Recompute the touched station-days and station-months from all current readings
    of the touched stations, and upsert them into both published tables together. False,
    and no change, if a recomputed row fails an error check."""
    stations = touched.select("station_id").distinct()
    station_rows = join_small(raw, stations, "station_id", "left_semi")
    partials = store(rollups.day_partials(cleaning.clean_readings(station_rows)), "day-partials")
    days = touched.select(*DAILY_KEY)
    months = days.select("station_id", F.month("formatted_date").alias("month")).distinct()
    new_daily = store(rollups.daily_from_partials(partials).join(days, DAILY_KEY, "left_semi"), "touched-daily")
    new_monthly = store(rollups.monthly_from_partials(partials).join(months, MONTHLY_KEY, "left_semi"), "touched-monthly")
    failed = quality.first_failed_gate(quality.validation_report(new_daily, new_monthly).collect())
    if failed is not None:
        logging.getLogger(__name__).error("check %s fails on recomputed rows; nothing is published", failed)
        return False
    daily = with_ordered_id(upsert(published.read(DAILY).drop("id"), new_daily, DAILY_KEY), DAILY_KEY)
    monthly = with_ordered_id(upsert(published.read(MONTHLY).drop("id"), new_monthly, MONTHLY_KEY), MONTHLY_KEY)
    published.publish({DAILY: daily, MONTHLY: monthly})
    return True
