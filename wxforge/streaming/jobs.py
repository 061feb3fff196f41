"""Streaming jobs over the readings and the landed files.

Each job has a ``*_stream`` function that starts the streaming query (so it can run
continuously with any trigger) and a job function of ``(spark, tables_dir)`` that runs it
over everything available, then returns the final result table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wxforge import config
from wxforge.functions import nan_to_null, observed_at, utc_date, wind_strength
from wxforge.operators import rollups
from wxforge.operators.ordering import with_ordered_id
from wxforge.operators.sequence import with_previous
from wxforge.session import new_work_dir, store
from wxforge.sources import landed as src
from wxforge.streaming.runner import (
    append_new,
    changelog_writer,
    latest_by_key,
    run_available,
    stored_days,
    stored_once,
    table_stream,
    write_once,
)

VALUES = [c for c in config.READING_COLUMNS if c != "formatted_date"]
INSTANT_KEY = ["station_id", "observed_at"]


def _readings(spark: SparkSession, tables_dir: str, max_files: int | None) -> DataFrame:
    s = table_stream(spark, tables_dir, "weather_hourly", max_files)
    return s.withColumn("observed_at", observed_at("formatted_date"))


def _start(
    df: DataFrame, write: Callable[[DataFrame, int], None], work_dir: str, once: bool
) -> StreamingQuery:
    writer = df.writeStream.foreachBatch(write).option("checkpointLocation", f"{work_dir}/checkpoint")
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")
    return writer.start()


def _start_once_each(
    df: DataFrame, key: list[str], first_by: str | None, work_dir: str, once: bool
) -> StreamingQuery:
    def write(batch: DataFrame, batch_id: int) -> None:
        append_new(f"{work_dir}/result", batch, batch_id, key, first_by)

    return _start(df, write, work_dir, once)


# ------------------------------------------------------------------ daily means


def daily_weather_stream(
    spark: SparkSession, tables_dir: str, work_dir: str, lateness_hours: int = 48,
    max_files: int | None = None, once: bool = True,
) -> StreamingQuery:
    """Daily means kept up to date as readings arrive. A reading counts when it arrives at
    most ``lateness_hours`` after the end of its UTC day; counted copies count once.

    Counted readings are stored once each, and every batch writes the days it changes anew
    from them. No watermark is involved, so neither disorder nor a reading dated in the
    future makes others drop out."""
    s = _readings(spark, tables_dir, max_files)
    day = utc_date("observed_at")
    deadline = F.timestamp_seconds((F.unix_date(day).cast("long") + 1) * 86400 + lateness_hours * 3600)
    counted = s.where(F.col("observed_at").isNotNull() & (F.col("ingested_at") <= deadline)).select(
        "station_id", "observed_at", F.col("formatted_date").alias("time_text"),
        *[nan_to_null(c).alias(c) if c in config.MEASURE_COLUMNS else F.col(c) for c in VALUES],
    )
    changed = changelog_writer(f"{work_dir}/result")

    def write(batch: DataFrame, batch_id: int) -> None:
        months = append_new(f"{work_dir}/readings", batch, batch_id, batch.columns)
        days = stored_days(
            batch.sparkSession, f"{work_dir}/readings", batch_id,
            *rollups.means(config.DAILY_MEANS), F.count(F.lit(1)).alias("readings"), months=months,
        )
        changed(days, batch_id)

    return _start(counted, write, work_dir, once)


STREAM_DAILY_SCHEMA = (
    "station_id long, formatted_date date, avg_temperature_c double, avg_apparent_temperature_c double, "
    "avg_humidity double, avg_wind_speed_kmh double, avg_visibility_km double, "
    "avg_pressure_millibars double, readings long"
)


def streaming_daily_weather(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None, lateness_hours: int = 48
) -> DataFrame:
    """Daily means maintained from the arriving readings, late rows accepted up to the
    lateness limit; the final table after everything available has been processed."""
    work = work_dir or new_work_dir(spark, "streaming_daily")
    run_available(lambda: daily_weather_stream(spark, tables_dir, work, lateness_hours))
    table = latest_by_key(spark, f"{work}/result", ["station_id", "formatted_date"], STREAM_DAILY_SCHEMA)
    return table.select(
        "station_id", "formatted_date", *config.DAILY_MEANS.values(),
        wind_strength("avg_wind_speed_kmh").alias("wind_strength"), "readings",
    )


# ------------------------------------------------------------------ wind alerts

ALERT_SCHEMA = "station_id long, observed_at timestamp, wind_speed_kmh double, alert_at timestamp"


def wind_alerts_stream(
    spark: SparkSession, tables_dir: str, work_dir: str, threshold: float = config.WIND_WARNING_KMH,
    max_files: int | None = None, once: bool = True,
) -> StreamingQuery:
    """One alert per station instant whose reading reports wind above ``threshold``, from
    the first qualifying row to arrive. Later copies or revisions, however late, find the
    stored alert and never alert again."""
    s = _readings(spark, tables_dir, max_files)
    qualifying = s.where(
        F.col("observed_at").isNotNull() & (nan_to_null("wind_speed_kmh") > F.lit(threshold))
    ).select("station_id", "observed_at", "wind_speed_kmh", F.col("ingested_at").alias("alert_at"))
    return _start_once_each(qualifying, INSTANT_KEY, "alert_at", work_dir, once)


def streaming_wind_alerts(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None, threshold: float = config.WIND_WARNING_KMH
) -> DataFrame:
    """High-wind alerts, each station instant alerted once; the final alert table."""
    work = work_dir or new_work_dir(spark, "streaming_alerts")
    run_available(lambda: wind_alerts_stream(spark, tables_dir, work, threshold))
    return stored_once(spark, f"{work}/result", ALERT_SCHEMA)


# ------------------------------------------------------------------ de-duplication

DEDUP_SCHEMA = (
    "station_id long, observed_at timestamp, temperature_c double, humidity double, "
    "wind_speed_kmh double, ingested_at timestamp"
)


def _on_time(spark: SparkSession, tables_dir: str, lateness_days: int, max_files: int | None) -> DataFrame:
    """Readings with a time that arrive at most ``lateness_days`` after it."""
    limit = F.expr(f"INTERVAL {lateness_days} DAYS")
    return _readings(spark, tables_dir, max_files).where(
        F.col("observed_at").isNotNull() & (F.col("ingested_at") <= F.col("observed_at") + limit)
    )


def dedup_readings_stream(
    spark: SparkSession, tables_dir: str, work_dir: str, lateness_days: int = 7,
    max_files: int | None = None, once: bool = True,
) -> StreamingQuery:
    """Each station instant once, from its earliest arrival; rows arriving more than
    ``lateness_days`` after the observation are dropped, so a batch is compared only with
    stored readings of the months within that limit."""
    return _start_once_each(
        _on_time(spark, tables_dir, lateness_days, max_files).select(
            *INSTANT_KEY, "temperature_c", "humidity", "wind_speed_kmh", "ingested_at"
        ),
        INSTANT_KEY, "ingested_at", work_dir, once,
    )


def streaming_dedup_readings(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Each station instant passed through once, the first version to arrive."""
    work = work_dir or new_work_dir(spark, "streaming_dedup")
    run_available(lambda: dedup_readings_stream(spark, tables_dir, work))
    return stored_once(spark, f"{work}/result", DEDUP_SCHEMA)


# ------------------------------------------------------------------ sessions

INSTANT_SCHEMA = "station_id long, observed_at timestamp"


def instants_stream(
    spark: SparkSession, tables_dir: str, work_dir: str, lateness_days: int = 7,
    max_files: int | None = None, once: bool = True,
) -> StreamingQuery:
    """Distinct station instants of readings arriving within the lateness limit, each
    stored once."""
    instants = _on_time(spark, tables_dir, lateness_days, max_files).select(*INSTANT_KEY)
    return _start_once_each(instants, INSTANT_KEY, None, work_dir, once)


def sessions_of(instants: DataFrame, gap_hours: float = 3.0) -> DataFrame:
    """Sessions of consecutive instants at most ``gap_hours`` apart, per station.

    Works as distributed sweeps (no per-station task): positions, the gap before each
    instant, then each session start paired with the end that follows it."""
    numbered = with_ordered_id(instants, ["station_id", "observed_at"], "pos")
    prev = store(with_previous(numbered, ["station_id"], "observed_at", ["observed_at"]), "session-gaps")
    gap = (F.unix_micros("observed_at") - F.unix_micros("previous_observed_at")) / 3.6e9
    starts = prev.where(F.col("previous_observed_at").isNull() | (gap > gap_hours))
    last = instants.groupBy("station_id").agg(F.max("observed_at").alias("t"))
    ends = starts.where(F.col("previous_observed_at").isNotNull()).select(
        "station_id", F.col("previous_observed_at").alias("t")
    ).unionByName(last)
    events = starts.select("station_id", F.col("observed_at").alias("t"), F.lit(0).alias("kind")).unionByName(
        ends.select("station_id", "t", F.lit(1).alias("kind"))
    )
    paired = with_previous(events, ["station_id"], ["t", "kind"], ["t"]).where(F.col("kind") == 1)
    pos = numbered.select("station_id", "observed_at", "pos")
    sessions = paired.select("station_id", F.col("previous_t").alias("session_start"), F.col("t").alias("session_end"))
    with_start = sessions.join(
        pos.withColumnRenamed("observed_at", "session_start").withColumnRenamed("pos", "p0"),
        ["station_id", "session_start"],
    )
    with_both = with_start.join(
        pos.withColumnRenamed("observed_at", "session_end").withColumnRenamed("pos", "p1"),
        ["station_id", "session_end"],
    )
    return with_both.select(
        "station_id", "session_start", "session_end", (F.col("p1") - F.col("p0") + 1).alias("readings")
    )


def streaming_station_sessions(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Reporting sessions per station (silences over three hours split them), from the
    distinct instants the stream has accepted; a late instant that bridges a silence
    merges the two sessions around it."""
    work = work_dir or new_work_dir(spark, "streaming_sessions")
    run_available(lambda: instants_stream(spark, tables_dir, work))
    return sessions_of(stored_once(spark, f"{work}/result", INSTANT_SCHEMA))


# ------------------------------------------------------------------ arrival volume

ARRIVAL_SCHEMA = "window_start timestamp, station_id long, rows long, late_rows long"


def hourly_arrivals_stream(
    spark: SparkSession, tables_dir: str, work_dir: str, late_hours: int = 24,
    max_files: int | None = None, once: bool = True,
) -> StreamingQuery:
    """Arrivals per station in hourly tumbling windows of arrival time, with the number
    that arrived more than ``late_hours`` after their observation."""
    s = _readings(spark, tables_dir, max_files)
    late = F.col("observed_at").isNotNull() & (
        F.unix_micros("ingested_at") - F.unix_micros("observed_at") > late_hours * 3_600_000_000
    )
    arrived = s.select(F.window("ingested_at", "1 hour")["start"].alias("window_start"), "station_id", late.alias("late"))
    changed = changelog_writer(f"{work_dir}/result")

    def write(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy("window_start", "station_id").agg(
            F.count(F.lit(1)).alias("rows"), F.count_if("late").alias("late_rows")
        )
        changed(counts, batch_id)

    return _start(arrived, write, work_dir, once)


def streaming_hourly_arrivals(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Arrival volume per station and UTC clock hour of arrival, with late arrivals: the sum
    of what each batch counted, whatever order files come in. A batch written twice counts
    once."""
    work = work_dir or new_work_dir(spark, "streaming_arrivals")
    run_available(lambda: hourly_arrivals_stream(spark, tables_dir, work))
    key = ["window_start", "station_id"]
    by_batch = stored_once(spark, f"{work}/result", ARRIVAL_SCHEMA + ", batch_id int").distinct()
    return by_batch.groupBy(*key).agg(F.sum("rows").alias("rows"), F.sum("late_rows").alias("late_rows"))


# ------------------------------------------------------------------ silent stations

SILENCE_STATE = "station_id long, heard_us long, alerted boolean, clock_us long"
SILENCE_SCHEMA = "station_id long, silent_since timestamp, alert_at timestamp, resumed_at timestamp"


def silent_stations_stream(
    spark: SparkSession, tables_dir: str, work_dir: str, silence_hours: int = 6,
    max_files: int | None = None, once: bool = True,
) -> StreamingQuery:
    """One alert per silence of more than ``silence_hours`` without a current reading, and
    a second row when the station reports again.

    Readings delivered later than that after their observation are no sign of life. The
    latest arrival from any station is the clock, so an alert comes while its station is still
    silent. Batches must come in order of arrival time; within one, order doesn't matter.
    Each batch starts from the one before it: when each station was last heard, in
    ``state/batch_id=<n>``. Older ones aren't read again. New alerts have ``new`` set in
    ``result``, each exactly once, also when a stopped batch is repeated."""
    limit = silence_hours * 3_600_000_000
    sent = F.unix_micros("ingested_at")
    arrived = _readings(spark, tables_dir, max_files).select(
        "station_id", sent.alias("at"), (sent - F.unix_micros("observed_at") <= limit).alias("alive")
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        if batch_id:
            before = session.read.schema(SILENCE_STATE).parquet(f"{work_dir}/state/batch_id={batch_id - 1}")
        else:
            before = session.createDataFrame([], SILENCE_STATE)
        clock = batch.select("at").union(before.select("clock_us")).agg(F.max("at")).first()[0]
        # No silence fits between two signs of life in one slot as long as the limit, so the
        # first and last of each slot tell all, however many readings a station sends.
        slots = (
            batch.where("alive")
            .groupBy("station_id", F.floor(F.col("at") / limit).alias("slot"))
            .agg(F.min("at").alias("first"), F.max("at").alias("last"))
        )
        known = before.select("station_id", F.col("heard_us").alias("first"), F.col("heard_us").alias("last"), "alerted")
        fresh = slots.join(before.select("station_id", "heard_us"), "station_id", "left").where(
            F.col("heard_us").isNull() | (F.col("last") > F.col("heard_us"))
        ).select("station_id", F.greatest("first", "heard_us").alias("first"), "last", F.lit(False).alias("alerted"))
        following = F.lead("first").over(Window.partitionBy("station_id").orderBy("first", "last"))
        heard = known.union(fresh).withColumn("next", following)
        silent = F.col("alerted") | (F.coalesce("next", F.lit(clock)) - F.col("last") > limit)
        heard = store(heard.withColumn("silent", silent), "silences")
        alerts = heard.where("silent AND (NOT alerted OR next IS NOT NULL)").select(
            "station_id",
            F.timestamp_micros("last").alias("silent_since"),
            F.timestamp_micros(F.col("last") + limit).alias("alert_at"),
            F.timestamp_micros("next").alias("resumed_at"),
            (~F.col("alerted")).alias("new"),
        )
        write_once(alerts, f"{work_dir}/result/batch_id={batch_id}")
        state = heard.where("next IS NULL").select(
            "station_id", F.col("last").alias("heard_us"), F.col("silent").alias("alerted"), F.lit(clock).alias("clock_us")
        )
        write_once(state, f"{work_dir}/state/batch_id={batch_id}")

    return _start(arrived, write, work_dir, once)


def silent_station_alerts(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None, silence_hours: int = 6
) -> DataFrame:
    """Silences of stations, each with the time of its alert and of the next sign of life."""
    work = work_dir or new_work_dir(spark, "streaming_silences")
    run_available(lambda: silent_stations_stream(spark, tables_dir, work, silence_hours))
    return stored_once(spark, f"{work}/result", SILENCE_SCHEMA).groupBy("station_id", "silent_since", "alert_at").agg(
        F.max("resumed_at").alias("resumed_at")
    )


# ------------------------------------------------------------------ file ingest


def _ingest_batch(out_dir: str):
    def write(files: DataFrame, batch_id: int) -> None:
        lines = src.unpacked_lines(files.select("path", "content")).persist()
        facts = src.file_facts(lines).select(
            "path", "folder", "is_archive_name", "valid_archive", "readable"
        )
        parsed = src.parsed_lines(lines, selected_only=False).persist()
        bad = src.quarantine(lines, parsed, selected_only=False)
        tag = F.lit(batch_id).cast("long")
        facts.withColumn("batch_id", tag).write.mode("append").partitionBy("batch_id").parquet(f"{out_dir}/files")
        parsed.withColumn("batch_id", tag).write.mode("append").partitionBy("batch_id").parquet(f"{out_dir}/lines")
        bad.withColumn("batch_id", tag).write.mode("append").partitionBy("batch_id").parquet(f"{out_dir}/quarantine")
        parsed.unpersist()
        lines.unpersist()

    return write


def file_ingest_stream(
    spark: SparkSession, tables_dir: str, work_dir: str, max_files: int | None = None, once: bool = True
) -> StreamingQuery:
    """Landed files parsed as they arrive; the checkpoint records processed input so a
    restart skips them. Per file facts and parsed lines are appended per batch."""
    files = table_stream(spark, tables_dir, "landed_files", max_files)
    writer = files.writeStream.foreachBatch(_ingest_batch(f"{work_dir}/result")).option(
        "checkpointLocation", f"{work_dir}/checkpoint"
    )
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")
    return writer.start()


def _selected_paths(spark: SparkSession, work: str) -> DataFrame:
    """Files each folder currently selects, from every file recorded so far: a valid
    archive wins over its plain file, whatever order they arrived in."""
    files = spark.read.parquet(f"{work}/result/files")
    latest = files.groupBy("path").agg(
        F.max_by(F.struct("folder", "is_archive_name", "valid_archive"), "batch_id").alias("f")
    ).select("path", "f.*")
    has_archive = latest.groupBy("folder").agg(F.max(F.col("is_archive_name") & F.col("valid_archive")).alias("_va"))
    return latest.join(has_archive, "folder").where(
        F.when(F.col("_va"), F.col("is_archive_name") & F.col("valid_archive")).otherwise(~F.col("is_archive_name"))
    ).select(F.col("path").alias("source_path"))


def streaming_file_ingest(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Landed files ingested as they appear: the rows of the file each folder currently
    selects (a valid archive arriving later withdraws its plain file's rows)."""
    work = work_dir or new_work_dir(spark, "streaming_files")
    run_available(lambda: file_ingest_stream(spark, tables_dir, work))
    return file_ingest_rows(spark, work)


def file_ingest_rows(spark: SparkSession, work: str) -> DataFrame:
    """The current reading rows of a file-ingest stream's output."""
    lines = spark.read.parquet(f"{work}/result/lines")
    good = lines.where(~F.col("lacks_required") & F.col("reason").isNull())
    once_each = good.groupBy("source_path", "line_number").agg(
        F.max_by(F.struct("station_code", "observed_at", "temperature_c"), "batch_id").alias("r")
    )
    return once_each.join(_selected_paths(spark, work), "source_path", "left_semi").select(
        "source_path", "line_number", "r.station_code", "r.observed_at", "r.temperature_c"
    )


def file_ingest_quarantine(spark: SparkSession, work: str) -> DataFrame:
    """The current quarantine of a file-ingest stream's output: bad lines and files
    lacking required columns, of the files currently selected."""
    bad = spark.read.parquet(f"{work}/result/quarantine")
    once_each = bad.groupBy("source_path", "line_number").agg(
        F.max_by(F.struct("reason", "line"), "batch_id").alias("q")
    )
    return once_each.join(_selected_paths(spark, work), "source_path", "left_semi").select(
        "source_path", "line_number", "q.reason", "q.line"
    )
