"""Storms against their reference SQL and a search over all pairs."""

from __future__ import annotations

import random

from tests.conftest import assert_same_rows, data_dir, duck, duck_rows, odd_tables, spark_rows
from wxforge.operators.components import connected_components
from wxforge.plans import storms
from wxforge.plans.sql import sql_text


def test_tracks_match_reference_sql(spark):
    for tables in (odd_tables(), data_dir("sf0.1")):
        actual = spark_rows(storms.storm_tracks(spark, tables))
        assert len(actual) > 10
        assert_same_rows(actual, duck_rows(duck(tables), sql_text("storm_tracks")))


def test_few_links_connect_like_all_pairs(spark):
    # Made-up storm hours of stations in a row; those next to each other are close.
    rng = random.Random(5)
    hours = sorted({(rng.randrange(200), rng.randrange(8)) for _ in range(260)})
    spells = [(i, station, clock) for i, (clock, station) in enumerate(hours)]
    near = [(a, b) for a in range(8) for b in range(8) if abs(a - b) == 1]
    links = storms.storm_links(
        spark.createDataFrame(spells, "id long, station_id long, clock long"),
        spark.createDataFrame(near, "station_id long, neighbour_id long"),
        3,
    )
    close = [(i, j) for i, s, c in spells for j, t, d in spells if abs(s - t) <= 1 and abs(c - d) <= 3]
    root, before = {i: i for i, _, _ in spells}, None
    while root != before:
        before = dict(root)
        for i, j in close:
            root[i] = min(root[i], root[j])
    got = {r.node: r.root for r in connected_components(links).collect()}
    assert {i: got.get(i, i) for i in root} == root and len(set(root.values())) > 3
