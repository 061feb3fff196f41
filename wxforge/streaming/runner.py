"""Stream sources, keyed change-log sinks and run-to-completion helpers.

Update-mode results are written by ``foreachBatch`` as a change log: every micro-batch
appends its updated rows under ``batch_id=<n>``. A replayed batch appends the same rows
again, so reading the latest batch per key gives the current table whatever happened,
and nothing is ever deleted. Checkpoints record progress, so a restart resumes where the
last committed batch ended.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from wxforge.functions import utc_date


def table_stream(spark: SparkSession, tables_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """The table ``name`` of ``tables_dir`` read as a stream of its Parquet files; files
    added later (next to it or inside it, when it is a folder) arrive as new data."""
    pattern = f"{tables_dir.rstrip('/')}/{name}.parquet*"
    schema = spark.read.parquet(pattern).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(pattern)


def changelog_writer(out_dir: str) -> Callable[[DataFrame, int], None]:
    """A foreachBatch function appending each batch's rows under its batch id."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").partitionBy(
            "batch_id"
        ).parquet(out_dir)

    return write


def _log_if_any(spark: SparkSession, out_dir: str) -> DataFrame | None:
    try:
        return spark.read.parquet(out_dir)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def write_once(rows: DataFrame, path: str) -> None:
    """Store a batch's distinct rows in its own folder, but for those that a stopped try at
    the same batch left there."""
    left = _log_if_any(rows.sparkSession, path)
    (rows if left is None else rows.subtract(left)).write.mode("append").parquet(path)


def _month(day: Column) -> Column:
    return F.year(day) * 100 + F.month(day)


def append_new(
    out_dir: str, batch: DataFrame, batch_id: int, key: Sequence[str], first_by: str | None = None
) -> list[int] | None:
    """Append the rows of ``batch`` whose ``key`` isn't stored yet, each key once.

    The stored rows are the memory of the stream, so it keeps no state, forgets nothing
    however late or out of order rows come, and a replayed batch adds only what is missing.
    Rows lie by month of ``observed_at`` and only the months of the batch are searched. Of
    rows sharing a key the one with the least ``first_by`` stays. Returns the months
    searched, or None if nothing was stored before.
    """
    spark = batch.sparkSession
    values = [c for c in batch.columns if c not in key]
    if values:
        first = F.min_by(F.struct(*values), first_by) if first_by else F.any_value(F.struct(*values))
        once = batch.groupBy(*key).agg(first.alias("_row")).select(*key, "_row.*")
    else:
        once = batch.select(*key).distinct()
    month = _month(utc_date("observed_at"))
    once = once.withColumn("month", month)
    months = None
    log = _log_if_any(spark, out_dir)
    if log is not None:
        months = [r[0] for r in batch.select(month).distinct().collect()]
        seen = log.where(F.col("month").isin(months)).select(*[F.col(k).alias(f"_seen_{k}") for k in key])
        same = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_seen_{k}")) for k in key])
        once = once.join(seen, same, "left_anti")
    once.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").partitionBy(
        "month", "batch_id"
    ).parquet(out_dir)
    return months


def stored_once(spark: SparkSession, out_dir: str, schema: str) -> DataFrame:
    """The rows that ``append_new`` has stored."""
    log = _log_if_any(spark, out_dir)
    empty = spark.createDataFrame([], schema)
    return empty if log is None else log.select(*empty.columns)


def stored_days(
    spark: SparkSession, out_dir: str, days: DataFrame | int, *aggregates: Column, months: list[int] | None = None
) -> DataFrame:
    """``aggregates`` of all stored rows of some station-days: those in a table (station_id,
    formatted_date) or, given a batch's id, those to which that batch has added rows.

    All days of the months read are summed up before the others go: that shuffles a row
    per day and task, not every reading. The stored rows themselves tell which days a batch
    changed, so its input isn't read again. ``append_new`` returns its ``months``."""
    log = _log_if_any(spark, out_dir)
    if log is None:
        log = spark.createDataFrame([], "station_id long, observed_at timestamp, month int, batch_id int")
    day = ["station_id", "formatted_date"]
    rows = log.withColumn("formatted_date", utc_date("observed_at"))
    if isinstance(days, DataFrame):
        months = [r[0] for r in days.select(_month(F.col("formatted_date"))).distinct().collect()]
        return rows.where(F.col("month").isin(months)).groupBy(*day).agg(*aggregates).join(days, day, "left_semi")
    if months is not None:
        rows = rows.where(F.col("month").isin(months))
    added = F.bool_or(F.col("batch_id") == days).alias("_added")
    summed = rows.where(F.col("station_id").isNotNull()).groupBy(*day).agg(*aggregates, added)
    return summed.where("_added").drop("_added")


def latest_by_key(spark: SparkSession, out_dir: str, key: Sequence[str], schema: str) -> DataFrame:
    """The current table of a change log: the row from the latest batch for each key."""
    log = _log_if_any(spark, out_dir)
    if log is None:
        return spark.createDataFrame([], schema)
    values = [c for c in log.columns if c not in set(key) | {"batch_id"}]
    latest = log.groupBy(*key).agg(F.max_by(F.struct(*values), "batch_id").alias("_row"))
    return latest.select(*key, "_row.*")


def run_available(query_start: Callable[[], StreamingQuery]) -> None:
    """Start a query that processes everything available now, and wait for it."""
    query = query_start()
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")
