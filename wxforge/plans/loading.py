"""Jobs that combine the landing folder with what was loaded before: filling holes of the
readings feed from files, and going on with a load that was stopped."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxforge import config
from wxforge.functions import observed_at
from wxforge.operators import cleaning, rollups
from wxforge.operators.ordering import with_ordered_id
from wxforge.plans.core import readings
from wxforge.plans.landing import ingest, ingest_files
from wxforge.session import join_small, new_work_dir, read_table, store
from wxforge.sinks.published import PublishedStore
from wxforge.sources import landed

DAY = ["station_id", "formatted_date"]


def backfill_daily_from_files(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """The daily table from the feed and, where the feed has no reading of a station at an
    instant, from the landed files; ``file_readings`` counts those in each day.

    Both sources are cleaned together, so medians cover both. File rows of codes that no
    station has are left out. Stores the table."""
    feed = readings(spark, tables_dir).select("station_id", *config.READING_COLUMNS)
    typed, _ = ingest(spark, tables_dir)
    register = read_table(spark, tables_dir, "stations").groupBy("station_code").agg(F.min("station_id").alias("station_id"))
    instant = ["station_id", "observed_at"]
    from_stations = store(
        join_small(typed.where(F.col("observed_at").isNotNull()), register.dropna(), "station_code", "inner")
        .select("observed_at", *feed.columns),
        "file-readings",
    )
    # Files hold few of the feed's instants, so the feed is searched for theirs instead of
    # being shuffled whole.
    feed_instants = feed.select("station_id", observed_at("formatted_date").alias("observed_at"))
    known = join_small(feed_instants, from_stations.select(*instant).distinct(), instant, "left_semi").distinct()
    holes = store(from_stations.join(known, instant, "left_anti").select(*feed.columns), "holes")
    every = feed.withColumn("from_file", F.lit(False)).unionByName(holes.withColumn("from_file", F.lit(True)))

    # No instant of a station comes from both sources, so keeping them apart merges the same repeats.
    series = ["station_id", "from_file"]
    filled = cleaning.fill_with_medians(cleaning.typed_readings(every))
    clean = cleaning.with_utc_keys(cleaning.drop_repeated_readings(filled, series))
    partials = store(rollups.day_partials(clean, series), "day-partials")
    from_files = partials.groupBy(*DAY).agg(
        F.coalesce(F.sum(F.when(F.col("from_file"), F.col("_rows"))), F.lit(0)).alias("file_readings")
    )
    # A missing station id is a station of its own, as in the daily table.
    same_day = F.col("d.station_id").eqNullSafe(F.col("f.station_id")) & (F.col("d.formatted_date") == F.col("f.formatted_date"))
    daily = rollups.daily_from_partials(partials).alias("d").join(from_files.alias("f"), same_day).select("d.*", "file_readings")
    columns = ["id", *DAY, *config.DAILY_MEANS.values(), "wind_strength", "file_readings"]
    return store(with_ordered_id(daily, DAY).select(*columns), "daily-weather-backfilled", output_dir)


LOADED = "loaded_files"
LOADED_SCHEMA = "folder string, path string, modified_at timestamp, length long, run string"


def _loaded_files(spark: SparkSession, loads: PublishedStore) -> DataFrame:
    if LOADED in loads.locations():
        return loads.read(LOADED)
    return spark.createDataFrame([], LOADED_SCHEMA)


def loaded_readings(spark: SparkSession, store_root: str) -> DataFrame:
    """The readings of a load's files in their last loaded version. A folder counts through
    the file that was loaded last, so an archive withdraws the rows of its plain file."""
    files = _loaded_files(spark, PublishedStore(spark, store_root)).select("run", F.col("path").alias("source_path"))
    return spark.read.option("basePath", store_root).parquet(f"{store_root}/run=*/readings").join(
        files, ["run", "source_path"], "left_semi"
    ).drop("run")


def resume_landed_load(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Goes on loading the landing folder after a stopped run.

    Of the files that supply their folders' rows only those are ingested that no successful
    run has loaded in their present version (path, modification time and length). Readings
    and quarantine go to a folder of the run; one commit then lists its files as loaded, so
    a run that breaks off leaves nothing that counts. Returns each file's state (loaded,
    changed or new) before this run, with the readings and quarantined lines it gave."""
    files = read_table(spark, tables_dir, "landed_files")
    loads = PublishedStore(spark, store_root or new_work_dir(spark, "landed-load"))
    before = _loaded_files(spark, loads)
    succeeded = read_table(spark, tables_dir, "etl_runs").where(F.lower(F.trim("status")) == "success")
    version = ["path", "modified_at", "length"]
    known = (
        read_table(spark, tables_dir, "run_files").join(succeeded, "run_id", "left_semi").select(*version)
        .unionByName(before.select(*version))
        .select("path", F.struct("modified_at", "length").alias("known"))
    )
    valid = F.when(F.col("path").endswith(".zip"), landed.readable_archive("content")).otherwise(False)
    candidates = landed.with_selection(files.select(*version, valid.alias("valid_archive"))).where("selected")
    is_loaded = F.max(F.struct("modified_at", "length").eqNullSafe(F.col("known")))
    state = F.when(is_loaded, "loaded").when(F.count("known") > 0, "changed").otherwise("new")
    states = store(
        candidates.join(known, "path", "left").groupBy("folder", *version).agg(state.alias("state")), "file-states"
    )

    run = f"load-{uuid.uuid4().hex}"
    open_files = states.where("state <> 'loaded'")
    typed, quarantined = ingest_files(files.join(open_files, version, "left_semi"), f"{loads.root}/run={run}")
    found = (
        typed.select(F.col("source_path").alias("path"), F.lit(1).alias("good"))
        .unionByName(quarantined.select(F.col("source_path").alias("path"), F.lit(0).alias("good")))
        .groupBy("path")
        .agg(F.count_if(F.col("good") == 1).alias("readings"), F.count_if(F.col("good") == 0).alias("quarantined"))
    )
    now_loaded = open_files.select("folder", *version, F.lit(run).alias("run"))
    kept = before.join(now_loaded, "folder", "left_anti")
    loads.publish({LOADED: kept.unionByName(now_loaded)})
    return states.join(found, "path", "left").select(
        "path", "state", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("readings", "quarantined")]
    )
