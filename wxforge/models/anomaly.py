"""Robust anomaly scores of readings against their station's own history.

For each station and month of year, every measure gets a median and a median absolute
deviation (both from percentile_approx, so memory per group stays bounded; the readings
are re-read from column-pruned Parquet rather than cached). A reading's
score is its largest robust z-score over the measures; faults that the fixed range checks
miss, such as humidity sent in percent or a stuck anemometer, stand out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxforge.functions import nan_to_null, observed_at, utc_date
from wxforge.plans.core import readings
from wxforge.session import join_small

# Measures scored, with the smallest spread assumed for each, in their units.
SCORED = {
    "temperature_c": 0.5,
    "humidity": 0.02,
    "wind_speed_kmh": 1.0,
    "visibility_km": 0.5,
    "pressure_millibars": 1.0,
}
FLAG_SCORE = 6.0
ACCURACY = 1_000


def reading_anomaly_scores(spark: SparkSession, tables_dir: str, flag_score: float = FLAG_SCORE) -> DataFrame:
    """Every raw reading with a time, scored against its station's month-of-year history:
    anomaly_score (largest robust z-score), the measure that gave it, and a flag."""
    raw = readings(spark, tables_dir)
    ts = observed_at("formatted_date")
    rows = raw.where(ts.isNotNull()).select(
        "station_id", ts.alias("observed_at"), "ingested_at",
        F.month(utc_date(ts)).alias("month"),
        *[nan_to_null(c).alias(c) for c in SCORED],
    )
    keys = ["station_id", "month"]
    centre = rows.groupBy(*keys).agg(
        *[F.percentile_approx(c, 0.5, ACCURACY).alias(f"med_{c}") for c in SCORED]
    )
    with_centre = join_small(rows, centre, keys, "left")
    spread = with_centre.groupBy(*keys).agg(
        *[F.percentile_approx(F.abs(F.col(c) - F.col(f"med_{c}")), 0.5, ACCURACY).alias(f"mad_{c}") for c in SCORED]
    )
    scored = join_small(with_centre, spread, keys, "left")
    z = {
        c: F.abs(F.col(c) - F.col(f"med_{c}"))
        / F.greatest(F.coalesce(F.col(f"mad_{c}") * 1.4826, F.lit(floor)), F.lit(floor))
        for c, floor in SCORED.items()
    }
    best = F.greatest(*[F.struct(F.coalesce(v, F.lit(0.0)).alias("z"), F.lit(c).alias("c")) for c, v in z.items()])
    return scored.select(
        "station_id", "observed_at", "ingested_at",
        best["z"].alias("anomaly_score"),
        F.when(best["z"] > 0, best["c"]).alias("worst_column"),
        (best["z"] > F.lit(flag_score)).alias("flagged"),
    )
