"""Jobs that compare stations with each other: groups of stations whose temperatures move
together, and outages filled from the stations around."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wxforge.operators.components import connected_components
from wxforge.plans.core import rollup_tables
from wxforge.plans.history import regular_hourly_temperature
from wxforge.session import join_small, read_table, store

EARTH_RADIUS_KM = 6371.0
#: Stations that one task compares with as many others.
BLOCK_STATIONS = 128
#: Days that are multiplied at once, so that the length of the record doesn't matter.
BLOCK_DAYS = 4096


def _joined(linked: np.ndarray, ids: np.ndarray) -> list[tuple[int, int]]:
    """Few links that connect the same stations as the matrix ``linked`` does."""
    root = list(range(len(ids)))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    kept = []
    for i, j in np.argwhere(linked).tolist():
        a, b = find(i), find(j)
        if a != b:
            root[a] = b
            kept.append((int(ids[i]), int(ids[j])))
    return kept


def _correlated(least_days: int, least_correlation: float):
    """For two blocks of stations, the links between and within them."""

    def run(table: pa.Table) -> pa.Table:
        ids = table["station_id"].to_numpy()
        days = [np.array(d, dtype=np.int64) for d in table["days"].to_pylist()]
        values = [np.array(v) - np.mean(v) for v in table["temperatures"].to_pylist()]
        first, last = min(d.min() for d in days), max(d.max() for d in days)
        n, total, square, product = (np.zeros((len(ids), len(ids))) for _ in range(4))
        for start in range(first, last + 1, BLOCK_DAYS):
            x, has = np.zeros((2, len(ids), BLOCK_DAYS))
            for i, (d, v) in enumerate(zip(days, values)):
                inside = (d >= start) & (d < start + BLOCK_DAYS)
                x[i, d[inside] - start], has[i, d[inside] - start] = v[inside], 1
            # Each station's sums are over the days that it shares with the other.
            n += has @ has.T
            total += x @ has.T
            square += x**2 @ has.T
            product += x @ x.T
        spread = n * square - total**2
        steady = spread <= 1e-12 * n * square  # no correlation with a constant
        with np.errstate(invalid="ignore", divide="ignore"):
            correlation = (n * product - total * total.T) / np.sqrt(spread * spread.T)
        linked = (n >= least_days) & ~steady & ~steady.T & (correlation >= least_correlation)
        links = _joined(np.triu(linked, 1), ids)
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    return run


def similar_station_components(
    spark: SparkSession, tables_dir: str, least_days: int = 30, least_correlation: float = 0.9
) -> DataFrame:
    """Groups of stations whose daily mean temperatures move together.

    Two stations are linked if they share enough days and their temperatures on these days
    correlate strongly; groups are what links connect. Every pair is compared, in blocks of
    stations: a block's correlations with another are four matrix products, and of its links
    only as many are kept as connect the same stations. A station has one value a day, so
    even the busiest one is a short series.
    """
    daily, _ = rollup_tables(spark, tables_dir, ids=False)
    day = F.struct(F.unix_date("formatted_date").alias("day"), F.col("avg_temperature_c").alias("t"))
    series = store(
        daily.where("avg_temperature_c IS NOT NULL").groupBy("station_id").agg(F.collect_list(day).alias("s")).select(
            "station_id", F.col("s.day").alias("days"), F.col("s.t").alias("temperatures")
        ),
        "station-series",
    )
    blocks = 1 + series.count() // BLOCK_STATIONS
    own = F.pmod(F.xxhash64("station_id"), F.lit(blocks))
    dealt = series.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    links = (
        dealt.groupBy(F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
        .applyInArrow(_correlated(least_days, least_correlation), "a long, b long")
    )
    roots = connected_components(links).withColumnRenamed("node", "station_id")
    found = series.select("station_id").join(roots, "station_id", "left").select(
        "station_id", F.coalesce("root", "station_id").alias("component_id")
    )
    sizes = found.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_size"))
    return join_small(found, sizes, "component_id").select("station_id", "component_id", "component_size")


def _distance_km(a: str, b: str) -> Column:
    """Great-circle distance of the points a and b (struct columns lat, lon in radians)."""
    lat, lon = (F.sin((F.col(f"{b}.{c}") - F.col(f"{a}.{c}")) / 2) for c in ("lat", "lon"))
    h = lat * lat + F.cos(f"{a}.lat") * F.cos(f"{b}.lat") * lon * lon
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def station_pairs(stations: DataFrame, within_km: float) -> DataFrame:
    """station_id, neighbour_id and distance_km of different stations less than ``within_km``
    apart, both ways round.

    Stations are points on a sphere in space, cut into cubes as wide as the distance, so
    neighbours lie in the same or adjoining cubes, at the poles and the date line as well.
    Stations with impossible coordinates have no neighbours.
    """
    placed = stations.where("latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180").select(
        "station_id", F.struct(F.radians("latitude").alias("lat"), F.radians("longitude").alias("lon")).alias("at")
    )
    x, y, z = F.cos("at.lat") * F.cos("at.lon"), F.cos("at.lat") * F.sin("at.lon"), F.sin("at.lat")
    cubes = [F.floor(c * EARTH_RADIUS_KM / within_km) for c in (x, y, z)]  # a chord is shorter than its arc
    here = placed.select("station_id", "at", *[c.alias(f"cube{i}") for i, c in enumerate(cubes)])
    there = here.select(F.col("station_id").alias("neighbour_id"), F.col("at").alias("there"), "cube0", "cube1", "cube2")
    for i in range(3):
        there = there.withColumn(f"cube{i}", F.explode(F.array(*[F.col(f"cube{i}") + d for d in (-1, 0, 1)])))
    return (
        here.join(there, ["cube0", "cube1", "cube2"])
        .where("station_id <> neighbour_id")
        .select("station_id", "neighbour_id", _distance_km("at", "there").alias("distance_km"))
        .where(F.col("distance_km") < within_km)
    )


def neighbour_filled_temperature(
    spark: SparkSession, tables_dir: str, within_km: float = 1200.0, longest_bridge: int = 6
) -> DataFrame:
    """The unbroken hourly temperature series with long outages filled from nearby stations.

    A missing hour becomes the station's normal for that month and hour of the day, plus how
    much warmer than their own normals its neighbours were just then; near ones count more.
    Where there is no such normal or no neighbour measured in that hour, it stays missing.
    ``neighbours`` tells how many were used.
    """
    series = store(regular_hourly_temperature(spark, tables_dir, longest_bridge), "hourly-temperature")
    hours = F.floor(F.unix_seconds("hour") / 3600)
    keyed = series.withColumn("clock", F.pmod(hours, F.lit(24))).withColumn(
        "month", F.month(F.date_from_unix_date(F.floor(hours / 24).cast("int")))
    )
    measured = keyed.where("source = 'measured'")
    normals = store(
        measured.groupBy("station_id", "month", "clock").agg(F.avg("temperature_c").alias("normal")), "temperature-normals"
    )
    season = ["station_id", "month", "clock"]
    warmer = measured.join(normals, season).select(
        F.col("station_id").alias("neighbour_id"), "hour", (F.col("temperature_c") - F.col("normal")).alias("warmer")
    )
    near = store(station_pairs(read_table(spark, tables_dir, "stations"), within_km), "station-pairs").select(
        "station_id", "neighbour_id", (1 - F.col("distance_km") / within_km).alias("weight")
    )
    filled = (
        keyed.where("source = 'missing'")
        .join(normals, season)
        .join(near, "station_id")
        .join(warmer, ["neighbour_id", "hour"])
        .groupBy("station_id", "hour")
        .agg(
            (F.first("normal") + F.sum(F.col("weight") * F.col("warmer")) / F.sum("weight")).alias("filled"),
            F.count(F.lit(1)).cast("int").alias("n"),
        )
    )
    missing = series.where("source = 'missing'").join(filled, ["station_id", "hour"], "left").select(
        "station_id",
        "hour",
        F.col("filled").alias("temperature_c"),
        F.when(F.col("n").isNotNull(), "neighbours").otherwise("missing").alias("source"),
        F.coalesce("n", F.lit(0)).alias("neighbours"),
    )
    return series.where("source <> 'missing'").withColumn("neighbours", F.lit(0)).union(missing)
