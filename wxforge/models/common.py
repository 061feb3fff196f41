"""Shared pieces of the learning jobs: the held-out split, time features and metrics."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger("wxforge.models")

HOLDOUT_BUCKETS = 10
HOLDOUT_BUCKET = 0
#: Training rows in a partition at most, so that one fits an executor's memory.
PARTITION_ROWS = 5_000_000


def held_out(*cols: str) -> Column:
    """True for the fixed tenth of rows whose hash of ``cols`` falls in the held-out bucket."""
    return F.pmod(F.xxhash64(*[F.col(c) for c in cols]), F.lit(HOLDOUT_BUCKETS)) == HOLDOUT_BUCKET


def with_time_features(df: DataFrame, ts: str = "observed_at") -> DataFrame:
    """UTC month, hour and a smooth day-of-year position of an instant."""
    seconds = F.unix_seconds(ts)
    day_of_year = F.dayofyear(F.date_from_unix_date(F.floor(seconds / 86400).cast("int")))
    angle = day_of_year * (2 * 3.141592653589793 / 365.25)
    return (
        df.withColumn("month_of_year", F.month(F.date_from_unix_date(F.floor(seconds / 86400).cast("int"))).cast("double"))
        .withColumn("hour_of_day", F.floor(F.pmod(seconds, F.lit(86400)) / 3600).cast("double"))
        .withColumn("season_sin", F.sin(angle))
        .withColumn("season_cos", F.cos(angle))
    )


def tree_partitions(spark: SparkSession, rows: int) -> int:
    """The fewest partitions that keep all cores busy and hold ``PARTITION_ROWS`` at most."""
    cores = spark.sparkContext.defaultParallelism
    return cores * max(1, -(-rows // (cores * PARTITION_ROWS)))


def for_trees(train: DataFrame) -> DataFrame:
    """Training rows in as few partitions as keep all cores busy.

    Tree learners gather statistics of every open node once per partition and shuffle them,
    so many partitions cost far more than the rows in them. ``train`` should be cached."""
    return train.coalesce(tree_partitions(train.sparkSession, train.count()))


def report(spark: SparkSession, job: str, metrics: dict[str, float]) -> DataFrame:
    """Log the job's held-out quality and return it as a one-row-per-metric table."""
    for name, value in metrics.items():
        log.warning("%s %s = %.6f", job, name, value)
    return spark.createDataFrame(
        [(job, k, float(v)) for k, v in metrics.items()], "job string, metric string, value double"
    )
