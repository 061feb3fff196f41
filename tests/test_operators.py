"""Property tests of the distributed operators against plain pandas / NumPy versions,
on generated data that includes a hot key holding most rows, repeats, nulls and NaN."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, spark_rows
from wxforge.operators import quantiles
from wxforge.operators.ordering import with_ordered_id
from wxforge.operators.sequence import with_previous
from wxforge.operators.topk import top_k

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

values = st.one_of(
    st.none(),
    st.just(float("nan")),
    st.integers(-30, 30).map(float),
    st.floats(-50, 50, allow_nan=False, allow_infinity=False),
)
# Key 0 is hot: it draws most rows.
keys = st.one_of(st.just(0), st.just(0), st.just(0), st.integers(1, 5))


@SETTINGS
@given(st.lists(st.tuples(keys, values, values), min_size=1, max_size=300))
def test_exact_medians_equal_numpy(spark, rows):
    df = spark.createDataFrame(rows, "k long, a double, b double")
    got = {r.k: (r.median_a, r.median_b) for r in quantiles.exact_medians(df, ["k"], ["a", "b"], accuracy=50).collect()}
    pdf = pd.DataFrame(rows, columns=["k", "a", "b"])
    for k, group in pdf.groupby("k"):
        for i, c in enumerate(["a", "b"]):
            vals = group[c].dropna().to_numpy()
            if len(vals) == 0:
                assert k not in got or got[k][i] is None
            else:
                assert math.isclose(got[k][i], float(np.median(vals)), rel_tol=1e-12, abs_tol=1e-12)


def test_medians_skip_rows_without_key_and_columns_without_values(spark):
    rows = [(1, 2.0, None), (1, 4.0, float("nan")), (None, 1.0, 1.0), (2, None, None)]
    df = spark.createDataFrame(rows, "k long, a double, b double")
    assert [tuple(r) for r in quantiles.exact_medians(df, ["k"], ["a", "b"]).collect()] == [(1, 3.0, None)]


def test_middle_values_report_a_missed_bracket(spark):
    df = spark.createDataFrame([(1, float(v)) for v in range(10)], "k long, v double").withColumn(
        "column_name", F.lit("v")
    )
    wrong = spark.createDataFrame([(1, "v", 8.0, 9.0)], "k long, column_name string, lo double, hi double")
    row = quantiles._middle_values(df, ["k", "column_name"], wrong).collect()[0]
    assert row.m1 is None and row.m2 is None


@SETTINGS
@given(st.lists(st.tuples(keys, st.integers(0, 50)), min_size=1, max_size=200, unique=True))
def test_ordered_ids_are_positions(spark, rows):
    df = spark.createDataFrame(rows, "k long, t long").repartition(5)
    got = spark_rows(with_ordered_id(df, ["k", "t"]))
    expected = pd.DataFrame(sorted(rows), columns=["k", "t"])
    expected.insert(0, "id", range(len(expected)))
    assert_same_rows(got, expected)


@SETTINGS
@given(st.lists(st.tuples(keys, st.integers(0, 500), st.integers(-9, 9)), min_size=1, max_size=200,
                unique_by=lambda r: (r[0], r[1])))
def test_previous_row_equals_pandas_shift(spark, rows):
    df = spark.createDataFrame(rows, "k long, t long, x long").repartition(7)
    got = spark_rows(with_previous(df, ["k"], "t", ["t", "x"]))
    pdf = pd.DataFrame(rows, columns=["k", "t", "x"]).sort_values(["k", "t"])
    pdf["previous_t"] = pdf.groupby("k")["t"].shift(1)
    pdf["previous_x"] = pdf.groupby("k")["x"].shift(1)
    expected = pdf[["k", "t", "x", "previous_t", "previous_x"]].astype(object).where(pdf.notna(), None)
    expected["previous_t"] = expected["previous_t"].map(lambda v: None if v is None else int(v))
    expected["previous_x"] = expected["previous_x"].map(lambda v: None if v is None else int(v))
    assert_same_rows(got, expected)


@SETTINGS
@given(st.lists(st.tuples(keys, st.integers(0, 1000), st.integers(-5, 5)), min_size=1, max_size=300,
                unique_by=lambda r: (r[0], r[1])), st.integers(1, 4))
def test_top_k_equals_pandas(spark, rows, k):
    df = spark.createDataFrame(rows, "g long, id long, v long")
    got = spark_rows(top_k(df, ["g"], [F.col("v").desc(), F.col("id").asc()], k, spread=4))
    pdf = pd.DataFrame(rows, columns=["g", "id", "v"]).sort_values(["g", "v", "id"], ascending=[True, False, True])
    pdf["rank"] = pdf.groupby("g").cumcount() + 1
    expected = pdf[pdf["rank"] <= k][["g", "id", "v", "rank"]]
    assert_same_rows(got[["g", "id", "v", "rank"]], expected)


@SETTINGS
@given(st.lists(st.tuples(keys, st.one_of(st.none(), st.sampled_from(["rain", "snow", "Rain", " snow"]))),
                min_size=1, max_size=200))
def test_unique_mode_equals_pandas(spark, rows):
    from wxforge.operators.rollups import unique_mode

    df = spark.createDataFrame(rows, "g long, p string")
    got = {r.g: r.mode for r in unique_mode(df, ["g"], "p").collect()}
    pdf = pd.DataFrame(rows, columns=["g", "p"])
    for g, group in pdf.groupby("g"):
        counts = group["p"].dropna().value_counts()
        if len(counts) == 0:
            assert got.get(g) is None
            continue
        winners = counts[counts == counts.max()]
        assert got.get(g) == (winners.index[0] if len(winners) == 1 else None)


_instants = st.datetimes(min_value=dt.datetime(1990, 1, 1), max_value=dt.datetime(2030, 12, 31))


@SETTINGS
@given(st.lists(st.tuples(_instants, st.integers(-14 * 60, 14 * 60), st.sampled_from(["hhmm", "hh:mm", "none", "short"])),
                min_size=1, max_size=60))
def test_time_parsing_equals_python(spark, cases):
    from wxforge.functions import observed_at, offset_minutes, utc_date

    texts, expected = [], []
    for local, offset, style in cases:
        local = local.replace(microsecond=(local.microsecond // 1000) * 1000)
        if style == "none":
            offset = 0
        sign = "-" if offset < 0 else "+"
        hh, mm = divmod(abs(offset), 60)
        stamp = local.strftime("%Y-%m-%d %H:%M:%S")
        frac = f"{local.microsecond // 1000:03d}"
        if style == "short":
            frac = frac.rstrip("0") or "0"
        text = f"{stamp}.{frac}"
        if style in ("hhmm", "short"):
            text += f" {sign}{hh:02d}{mm:02d}"
        elif style == "hh:mm":
            text += f" {sign}{hh:02d}:{mm:02d}"
        utc = local - dt.timedelta(minutes=offset)
        micros = int((utc - dt.datetime(1970, 1, 1)) / dt.timedelta(microseconds=1))
        texts.append((text,))
        expected.append((micros, utc.date().isoformat(), offset))
    df = spark.createDataFrame(texts, "t string")
    got = df.select(
        F.unix_micros(observed_at("t")).alias("us"),
        F.date_format(utc_date(observed_at("t")), "yyyy-MM-dd").alias("d"),
        offset_minutes("t").alias("o"),
    ).collect()
    assert [(r.us, r.d, r.o) for r in got] == expected
