"""Shared fixtures: one local Spark session (in a non-UTC time zone, to prove results do
not depend on it), DuckDB over the same tables, and a tolerant frame comparison."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TABLES = [
    "weather_hourly",
    "stations",
    "landed_files",
    "daily_published",
    "monthly_published",
    "etl_runs",
    "run_files",
]


def data_dir(scale: str = "sf0.001") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="wxforge-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("wxforge-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "America/Sao_Paulo")
        .config("spark.sql.adaptive.enabled", "true")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    # Use the cluster's shared checkpoint folder when the session names one.
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(os.path.join(work, "checkpoints"))
    yield session
    session.stop()


def odd_tables() -> str:
    """The small copy of the tables with nulls, repeated rows and repeated keys."""
    inside = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    return inside if os.path.isdir(inside) else os.path.join(os.environ["TEST_DATA_DIR"], "..", "odd")


@pytest.fixture(scope="session", params=["sf0.001", "odd"])
def tables_dir(request):
    return odd_tables() if request.param == "odd" else data_dir(request.param)


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def spark_rows(df: DataFrame) -> pd.DataFrame:
    """Collect with instants as epoch microseconds and dates as ISO text."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            cols.append(F.unix_micros(F.col(f.name).cast("timestamp")).alias(f.name))
        elif isinstance(f.dataType, T.DateType):
            cols.append(F.date_format(f.name, "yyyy-MM-dd").alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols).toPandas()


def duck_rows(con, sql: str) -> pd.DataFrame:
    rel = con.sql(sql)
    cols = []
    for name, dtype in zip(rel.columns, rel.types):
        t = str(dtype).upper()
        q = f'"{name}"'
        if t.startswith("TIMESTAMP"):
            cols.append(f"epoch_us({q}) AS {q}")
        elif t == "DATE":
            cols.append(f"strftime({q}, '%Y-%m-%d') AS {q}")
        else:
            cols.append(q)
    return con.sql(f"SELECT {', '.join(cols)} FROM ({sql}) x").fetchdf()


def _norm(v):
    if hasattr(v, "tolist"):
        v = v.tolist()
    if v is None or (not isinstance(v, (list, tuple)) and pd.isna(v)):
        return None
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rel_tol=1e-9, abs_tol=1e-9,
                     float_tol_cols=None):
    """Same multiset of rows, ignoring order; doubles compared with a tolerance."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), (len(actual), len(expected))

    def key(row):
        return tuple(
            (0, "") if v is None else (1, round(v, 6)) if isinstance(v, float) else (1, str(v))
            for v in row
        )

    a = sorted((tuple(_norm(v) for v in r) for r in actual.itertuples(index=False)), key=key)
    e = sorted((tuple(_norm(v) for v in r) for r in expected.itertuples(index=False)), key=key)
    for ra, re_ in zip(a, e):
        for name, va, ve in zip(actual.columns, ra, re_):
            tol = (float_tol_cols or {}).get(name, abs_tol)
            if isinstance(va, float) or isinstance(ve, float):
                assert va is not None and ve is not None or va == ve, (name, ra, re_)
                if va is not None:
                    assert math.isclose(va, ve, rel_tol=rel_tol, abs_tol=tol), (name, ra, re_)
            else:
                assert va == ve, (name, ra, re_)


def assert_one_of_tied(actual: pd.DataFrame, expected: pd.DataFrame, candidates: pd.DataFrame,
                       key: list[str], tie: str):
    """For jobs that may return any one of several rows tied on ``tie``: the same keys
    and tie values as ``expected``, and every returned row is one of ``candidates``."""
    cols = key + [tie]
    assert_same_rows(actual[cols], expected[cols])
    def norm(df):
        return {tuple(_norm(v) for v in r) for r in df[list(actual.columns)].itertuples(index=False)}
    pool = norm(candidates)
    missing = [r for r in norm(actual) if r not in pool]
    assert not missing, missing[:3]
