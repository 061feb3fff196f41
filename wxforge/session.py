"""Session-level helpers: shared work folder, table paths and size-checked joins."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for lineage cuts and job outputs.

    Taken from ``spark.checkpoint.dir``; jobs never fall back to a machine-local folder,
    because executors on other hosts could not read it.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
            )
        # A local-mode session runs on one machine, so a fresh local folder is shared;
        # later calls find it as the context's checkpoint folder.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="wxforge-"))
        root = spark.sparkContext.getCheckpointDir()
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the shared root for one run's outputs."""
    return f"{shared_root(spark)}/wxforge/{purpose}-{uuid.uuid4().hex[:12]}"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and continue from the copy.

    Used where a nondeterministic step (row positions) must be computed exactly once,
    and where a long plan feeds several consumers. The copy survives lost executors.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def store(df: DataFrame, purpose: str, output_dir: str | None = None) -> DataFrame:
    """``df`` written as Parquet (to a fresh shared folder unless one is given) and read back.

    Unlike cached data, a copy is never taken for the result of a later run over changed
    input, and it survives lost executors.
    """
    path = output_dir or new_work_dir(df.sparkSession, purpose)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def join_small(big: DataFrame, small: DataFrame, on, how: str = "left") -> DataFrame:
    """Join ``big`` with an aggregated side that is usually small.

    ``small`` is stored first, so Spark knows its size in bytes: it broadcasts it below
    ``spark.sql.autoBroadcastJoinThreshold`` and shuffles, splitting skewed keys, above.
    """
    return big.join(store(small, "join-side"), on, how)
