"""Storms: strong winds at nearby stations and times, joined and followed hour by hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wxforge import config
from wxforge.operators.components import connected_components
from wxforge.operators.ordering import with_ordered_id
from wxforge.plans.core import clean_frame
from wxforge.plans.neighbours import station_pairs
from wxforge.session import join_small, read_table, store

#: Cut point of a near gale, in m/s.
NEAR_GALE_MS = next(cut for label, _, cut in config.WIND_BANDS if label == "Near Gale")


def storm_links(spells: DataFrame, near: DataFrame, within_hours: int) -> DataFrame:
    """Links (a, b) that connect what all pairs of close storm hours would connect.

    ``spells`` has ``id``, ``station_id`` and ``clock`` (a number of hours), ``near`` the
    pairs of close stations. Each storm hour is linked to the next one of its own station and,
    per close station, to the latest one there that isn't later than itself: storm hours
    between these two are linked through their own station already.
    """
    own = Window.partitionBy("station_id").orderBy("clock")
    follow = spells.select(
        "id", "station_id", "clock", F.lead("id").over(own).alias("next_id"), F.lead("clock").over(own).alias("next_clock")
    )
    same_station = follow.where(F.col("next_clock") - F.col("clock") <= within_hours).select(
        F.col("id").alias("a"), F.col("next_id").alias("b")
    )
    # The hours for which a storm hour is its station's latest one.
    until = F.least(F.col("clock") + within_hours, F.col("next_clock") - 1)
    latest = follow.select(
        F.col("station_id").alias("neighbour_id"), F.col("id").alias("b"), F.explode(F.sequence("clock", until)).alias("clock")
    )
    between = spells.join(near, "station_id").join(latest, ["neighbour_id", "clock"]).select(F.col("id").alias("a"), "b")
    return same_station.union(between)


def storm_tracks(
    spark: SparkSession, tables_dir: str, within_km: float = 300.0, within_hours: int = 3
) -> DataFrame:
    """Each storm's strongest point hour by hour.

    A storm hour is a clock hour in which a registered station reports at least a near gale;
    winds beyond the possible range don't count. Storm hours close in space and time belong
    to one storm, also through others. A storm is named by its first hour and the smallest
    station_id in it. Only storm hours take part in joins, a tiny share of the readings.
    """
    stations = read_table(spark, tables_dir, "stations")
    placed = stations.where("latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180").select(
        "station_id", "latitude", "longitude"
    )
    wind = F.col("wind_speed_kmh")
    strong = (
        clean_frame(spark, tables_dir)
        .where((wind / 3.6 > NEAR_GALE_MS) & (wind <= config.WIND_WARNING_KMH))
        .groupBy("station_id", F.floor(F.unix_seconds("observed_at") / 3600).alias("clock"))
        .agg(F.max(wind).alias("wind"))
    )
    # Numbered in time order, so a storm's smallest id is its first hour.
    spells = store(with_ordered_id(join_small(strong, placed, "station_id", "inner"), ["clock", "station_id"]), "storm-hours")
    near = store(station_pairs(stations, within_km), "station-pairs").select("station_id", "neighbour_id")
    roots = connected_components(storm_links(spells.select("id", "station_id", "clock"), near, within_hours))
    member = spells.join(roots.withColumnRenamed("node", "id"), "id", "left").withColumn("root", F.coalesce("root", "id"))
    peak = F.struct((-F.col("wind")).alias("calm"), "station_id", "latitude", "longitude")
    tracks = member.groupBy("root", "clock").agg(F.count(F.lit(1)).alias("stations"), F.min(peak).alias("peak"))
    first = spells.select(
        F.col("id").alias("root"), F.col("clock").alias("first_clock"), F.col("station_id").alias("first_station_id")
    )
    return tracks.join(first, "root").select(
        F.timestamp_seconds(F.col("first_clock") * 3600).alias("storm_start"),
        "first_station_id",
        F.timestamp_seconds(F.col("clock") * 3600).alias("hour"),
        "stations",
        (-F.col("peak.calm")).alias("peak_wind_kmh"),
        F.col("peak.station_id").alias("peak_station_id"),
        "peak.latitude",
        "peak.longitude",
    )
