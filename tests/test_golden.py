"""Hand-computed expectations: a nine-row file through the whole job, and wind-band
edges where Spark's own rounding functions pick the wrong band."""

from __future__ import annotations

import math

import pandas as pd
import pytest
from wxforge.functions import wind_strength
from wxforge.operators import quality

# Nine made-up readings of one station: a repeated instant written in two offsets, two
# rows equal once the gap is filled, a NaN humidity, a missing-value token for wind, a
# 0.0 pressure sentinel, and a "null" precipitation token.
GOLDEN_CSV = """Formatted Date,Summary,Precip Type,Temperature (C),Apparent Temperature (C),Humidity,Wind Speed (km/h),Wind Bearing (degrees),Visibility (km),Cloud Cover,Pressure (millibars),Daily Summary
2006-01-01 00:00:00.000 +0100,Clear,snow,0,-4,0.75,18,140,10,0,1016,Cold.
2006-01-01 01:00:00.000 +0100,Clear,rain,2,0,0.5,4,150,10,0,1010,Cold.
2006-01-01 00:00:00.000 +0000,Clear,rain,2,0,0.5,4,150,10,0,1010,Cold.
2006-01-01 12:00:00.000 +0100,Clear,snow,,2,1,8,160,,0,1012,Cold.
2006-01-01 12:00:00.000 +0100,Clear,snow,4,2,1,8,160,,0,1012,Cold.
2007-01-15 12:00:00.000 +0100,Clear,rain,20,20,NaN,36,170,12,0,1020,"Warm, dry."
2006-07-01 12:00:00.000 +0200,Clear,rain,4,3,0.25,NA,180,8,0,0,Cool.
2006-07-01 12:00:00.000 +0200,Foggy,snow,4,3,0.25,120,180,8,0,1000,Cool.
2006-10-10 12:00:00.000 +0200,Windy,null,30,31,0,150,190,16,0,1000,Hot.
"""

DAILY = [
    (0, "2005-12-31", 0.0, -4.0, 0.75, 18.0, 10.0, 1016.0, "Light Breeze"),
    (1, "2006-01-01", 3.0, 1.0, 0.75, 6.0, 10.0, 1011.0, "Light Air"),
    (2, "2006-07-01", 4.0, 3.0, 0.25, 66.5, 8.0, 500.0, "Near Gale"),
    (3, "2006-10-10", 30.0, 31.0, 0.0, 150.0, 16.0, 1000.0, "Violent Storm"),
    (4, "2007-01-15", 20.0, 20.0, 0.5, 36.0, 12.0, 1020.0, "Moderate Breeze"),
]
MONTHLY = [
    (0, 1, 8.666666666666666, 7.333333333333333, 0.6666666666666666, 11.0, 1014.0, "rain"),
    (1, 7, 4.0, 3.0, 0.25, 8.0, 500.0, None),
    (2, 10, 30.0, 31.0, 0.0, 16.0, 1000.0, None),
    (3, 12, 0.0, -4.0, 0.75, 10.0, 1016.0, "snow"),
]


WIND_EDGES = [
    (-1.0, None), (-0.1, "Calm"), (0.0, "Calm"), (5.57, "Calm"), (5.58, "Light Air"),
    (19.62, "Gentle Breeze"), (49.86, "Fresh Breeze"), (61.74, "Strong Breeze"),
    (88.02, "Gale"), (102.42, "Strong Gale"), (117.54, "Storm"), (117.55, "Violent Storm"),
    (float("nan"), None), (None, None),
]


def test_wind_band_edges(spark):
    df = spark.createDataFrame([(v,) for v, _ in WIND_EDGES], "kmh double")
    got = [r.label for r in df.select(wind_strength("kmh").alias("label")).collect()]
    assert got == [label for _, label in WIND_EDGES]


def _python_band(kmh):
    """The band by definition: round to 0.1 m/s, then look it up."""
    if kmh is None or math.isnan(kmh):
        return None
    s = round(kmh / 3.6, 1)
    bands = [(0, 1.5, "Calm"), (1.6, 3.3, "Light Air"), (3.4, 5.4, "Light Breeze"),
             (5.5, 7.9, "Gentle Breeze"), (8.0, 10.7, "Moderate Breeze"), (10.8, 13.8, "Fresh Breeze"),
             (13.9, 17.1, "Strong Breeze"), (17.2, 20.7, "Near Gale"), (20.8, 24.4, "Gale"),
             (24.5, 28.4, "Strong Gale"), (28.5, 32.6, "Storm")]
    for lo, hi, name in bands:
        if lo <= s <= hi:
            return name
    return "Violent Storm" if s >= 32.7 else None


def test_wind_bands_match_round_then_lookup_on_a_grid(spark):
    speeds = [i / 100 for i in range(-200, 20000)]
    df = spark.createDataFrame([(v,) for v in speeds], "kmh double")
    got = [r.label for r in df.select(wind_strength("kmh").alias("label")).collect()]
    assert got == [_python_band(v) for v in speeds]


def test_kmh_to_ms_matches_python_rounding_exactly(spark, tables_dir):
    from wxforge.functions import kmh_to_ms

    grid = [i / 100 for i in range(0, 40000)]
    data = [r.wind_speed_kmh for r in spark.read.parquet(f"{tables_dir}/weather_hourly.parquet")
            .select("wind_speed_kmh").distinct().collect()]
    speeds = [v for v in grid + data if v is not None and not math.isnan(v)]
    df = spark.createDataFrame([(v,) for v in speeds], "kmh double")
    got = [r.ms for r in df.select(kmh_to_ms("kmh").alias("ms")).collect()]
    assert got == [round(v / 3.6, 1) for v in speeds]
