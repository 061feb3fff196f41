"""Jobs over whole records against their reference SQL and plain calculations."""

from __future__ import annotations

from collections import defaultdict
from datetime import date

import numpy as np
import pytest

from tests.conftest import assert_same_rows, duck, duck_rows, spark_rows
from wxforge.plans import approx, climate
from wxforge.plans.sql import sql_text


@pytest.mark.parametrize("name", ["temperature_trends", "wind_return_levels", "like_for_like_years"])
def test_job_matches_reference_sql(spark, tables_dir, name):
    actual = spark_rows(getattr(climate, name)(spark, tables_dir))
    assert len(actual) or "sf0.001" in tables_dir
    assert_same_rows(actual, duck_rows(duck(tables_dir), sql_text(name)), rel_tol=1e-6, abs_tol=1e-7)


def plain_shifts(values, least, limit):
    """Splits by the definition, with a mean computed for every candidate."""
    n, spread = len(values), np.std(values)
    scores = []
    if spread > 1e-6:
        a = np.mean(values)
        for k in range(least, n - least + 1):
            b, c = np.mean(values[:k]), np.mean(values[k:])
            scores.append((k * ((b - a) / spread) ** 2 + (n - k) * ((c - a) / spread) ** 2, k))
    if not scores or max(scores)[0] <= limit:
        return [values]
    k = next(k for s, k in scores if s >= max(scores)[0] * (1 - 1e-9))
    return plain_shifts(values[:k], least, limit) + plain_shifts(values[k:], least, limit)


def test_shifts_match_the_definition(spark, tables_dir):
    series = defaultdict(list)
    for r in duck(tables_dir).sql(f"FROM ({sql_text('daily_weather')}) ORDER BY formatted_date").fetchdf().itertuples():
        for measure in climate.SHIFT_MEASURES:
            if not np.isnan(getattr(r, measure)):
                series[r.station_id, measure].append((r.formatted_date.date(), getattr(r, measure)))
    want = []
    for (station, measure), rows in series.items():
        parts, at = plain_shifts([v for _, v in rows], 7, 20.0), 0
        for before, after in zip(parts, parts[1:]):
            at += len(before)
            want.append((station, measure, rows[at][0], np.mean(before), np.mean(after)))
    got = sorted(tuple(r) for r in climate.sensor_shifts(spark, tables_dir).collect())
    assert [r[:3] for r in got] == [r[:3] for r in sorted(want)]
    assert np.allclose([r[3:] for r in got], [r[3:] for r in sorted(want)])


def test_shift_points():
    noise = np.tile([0.0, 0.2, -0.2, 0.1], 25)
    level = np.repeat([0.0, 5.0, 3.0, 3.0], 25)
    assert climate.shift_points(noise + level, 7, 20.0) == [0, 25, 50, 100]
    assert climate.shift_points(np.full(50, 4.0), 7, 20.0) == [0, 50]
    assert climate.shift_points(np.r_[np.zeros(6), np.ones(7)], 7, 1.0) == [0, 13]


def test_quantiles_of_any_period(spark, tables_dir):
    clean = duck(tables_dir).sql(f"SELECT station_id, utc_date, temperature_c FROM ({sql_text('clean_readings')}) WHERE temperature_c IS NOT NULL").fetchdf()
    first, last = date(2008, 3, 5), date(2012, 7, 1)
    whole = {tuple(r[:3]): r for r in approx.any_period_quantiles(spark, tables_dir).collect()}
    assert len({k[:2] for k in whole}) > 1
    periods = [*[k[:2] for k in whole][:3], (first, last), (first, first)]
    for r in approx.any_period_quantiles(spark, tables_dir, periods).collect():
        inside = (clean.utc_date.dt.date >= r.first_date) & (clean.utc_date.dt.date <= r.last_date)
        values = np.sort(clean.temperature_c[inside & (clean.station_id == r.station_id)].to_numpy())
        assert r["values"] == len(values)
        assert whole.get(tuple(r[:3]), r)["values"] == len(values)
        for q, found in zip((0.1, 0.5, 0.9), r[4:]):
            lowest, highest = np.searchsorted(values, found, "left") + 1, np.searchsorted(values, found, "right")
            assert highest >= lowest, "not one of the values"
            assert lowest - (0.01 * len(values) + 1) <= q * len(values) <= highest + 0.01 * len(values) + 1
