"""Comparisons between stations against their reference SQL and plain geometry."""

from __future__ import annotations

import math

import pytest

from tests.conftest import assert_same_rows, duck, duck_rows, spark_rows
from wxforge.plans import neighbours
from wxforge.plans.sql import sql_text


@pytest.mark.parametrize("name", ["similar_station_components", "neighbour_filled_temperature"])
def test_job_matches_reference_sql(spark, tables_dir, name):
    actual = spark_rows(getattr(neighbours, name)(spark, tables_dir))
    assert_same_rows(actual, duck_rows(duck(tables_dir), sql_text(name)), abs_tol=1e-7)


def test_blocks_of_stations_link_across(spark, tables_dir, monkeypatch):
    whole = neighbours.similar_station_components(spark, tables_dir).toPandas()
    monkeypatch.setattr(neighbours, "BLOCK_STATIONS", 5)
    monkeypatch.setattr(neighbours, "BLOCK_DAYS", 365)
    assert_same_rows(neighbours.similar_station_components(spark, tables_dir).toPandas(), whole)


def test_pairs_at_poles_and_date_line(spark):
    # Made-up stations around the places where coordinates break off.
    places = [(0, 89.9, 10.0), (1, 89.9, -170.0), (2, 0.0, 179.9), (3, 0.0, -179.9), (4, 0.5, 0.0), (5, 0.5, 0.0), (6, 91.0, 0.0), (7, -89.0, 3.0)]
    places += [(10 + i, lat, lon) for i, (lat, lon) in enumerate((a, b) for a in map(float, range(-80, 81, 8)) for b in map(float, range(-180, 181, 9)))]
    stations = spark.createDataFrame(places, "station_id long, latitude double, longitude double")

    def km(a, b):
        (p, q), (r, s) = (map(math.radians, x[1:]) for x in (a, b))
        return 6371 * math.acos(max(-1, min(1, math.sin(p) * math.sin(r) + math.cos(p) * math.cos(r) * math.cos(q - s))))

    valid = [p for p in places if abs(p[1]) <= 90]
    want = {(a[0], b[0]) for a in valid for b in valid if a[0] != b[0] and km(a, b) < 1200}
    got = neighbours.station_pairs(stations, 1200.0).collect()
    assert len(got) == len(want) and {(r.station_id, r.neighbour_id) for r in got} == want
