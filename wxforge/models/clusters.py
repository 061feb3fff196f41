"""Climate clusters of stations: Lloyd's k-means with a deterministic start.

Stations are rows of one small per-station table; each round evaluates distances to the
current k centres as column expressions (the centres are k short vectors, so only they
travel through the driver) and one grouped aggregate moves the centres.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wxforge.models.common import report
from wxforge.plans.core import clean_frame

FEATURES = ["temperature_c", "humidity", "wind_speed_kmh", "pressure_millibars"]


def standardised_features(clean: DataFrame) -> DataFrame:
    """Per-station means of the features, standardised across stations (population
    standard deviation; a constant feature becomes 0). Stations missing any mean drop."""
    means = clean.groupBy("station_id").agg(*[F.avg(c).alias(c) for c in FEATURES]).dropna()
    stats = means.agg(
        *[F.avg(c).alias(f"m_{c}") for c in FEATURES], *[F.stddev_pop(c).alias(f"s_{c}") for c in FEATURES]
    ).collect()[0]
    cols = []
    for c in FEATURES:
        m, s = stats[f"m_{c}"], stats[f"s_{c}"]
        cols.append((F.lit(0.0) if not s else (F.col(c) - F.lit(m)) / F.lit(s)).alias(c))
    return means.select("station_id", *cols)


def _distance(centre: list[float]) -> Column:
    return F.sqrt(sum((F.col(c) - F.lit(v)) ** 2 for c, v in zip(FEATURES, centre)))


def _nearest(centres: list[list[float]]) -> Column:
    """Index of the nearest centre; ties go to the lower index."""
    best = _distance(centres[0])
    index = F.lit(0)
    for j in range(1, len(centres)):
        d = _distance(centres[j])
        index = F.when(d < best, F.lit(j)).otherwise(index)
        best = F.least(best, d)
    return index


def kmeans(points: DataFrame, k_max: int = 4, max_rounds: int = 100) -> tuple[DataFrame, list[list[float]], int]:
    """Lloyd's iterations from the k points with the smallest station_id."""
    points = points.persist()
    start = points.orderBy("station_id").limit(k_max).collect()
    centres = [[float(r[c]) for c in FEATURES] for r in start]
    if not centres:
        return points.select("station_id", F.lit(0).alias("cluster"), F.lit(0.0).alias("distance")), [], 0
    previous = None
    rounds = 0
    while rounds < max_rounds:
        rounds += 1
        assign = _nearest(centres)
        changed = F.lit(1) if previous is None else (assign != _nearest(previous)).cast("int")
        moved = points.groupBy(assign.alias("cluster")).agg(
            *[F.avg(c).alias(c) for c in FEATURES], F.sum(changed).alias("changed")
        ).collect()
        previous = centres
        centres = [list(c) for c in centres]
        for r in moved:
            centres[r["cluster"]] = [float(r[c]) for c in FEATURES]
        if sum(r["changed"] for r in moved) == 0:
            break
    final = _nearest(previous)
    labelled = points.withColumn("cluster", final.cast("int"))
    distance = None
    for j, centre in enumerate(centres):
        d = _distance(centre)
        distance = F.when(F.col("cluster") == j, d) if distance is None else distance.when(F.col("cluster") == j, d)
    return labelled.select("station_id", "cluster", distance.alias("distance")), centres, rounds


def station_climate_clusters(spark: SparkSession, tables_dir: str, k: int = 4) -> DataFrame:
    """Stations grouped into at most ``k`` climate clusters over their standardised mean
    temperature, humidity, wind speed and pressure; distance to the cluster centre."""
    points = standardised_features(clean_frame(spark, tables_dir))
    result, _, rounds = kmeans(points, k)
    report(spark, "station_climate_clusters", {"rounds": float(rounds)})
    return result
