"""Jobs over a station's whole record: lasting shifts, trends, extremes, and years compared."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wxforge.plans.analytics import calendar_monthly_weather
from wxforge.plans.core import clean_frame, rollup_tables
from wxforge.session import store

SHIFT_MEASURES = ["avg_humidity", "avg_wind_speed_kmh", "avg_pressure_millibars"]
HIGHEST_WIND_KMH = 150.0
EULER_GAMMA = 0.5772156649


def _best_split(values: np.ndarray, least: int, limit: float) -> int | None:
    """Where the means before and after differ most, if by more than the limit."""
    n = len(values)
    spread = values.std()
    if n < 2 * least or spread <= 1e-6:
        return None
    before = np.arange(least, n - least + 1)
    risen = np.cumsum(values - values.mean())[before - 1]
    scores = (risen / spread) ** 2 * (1 / before + 1 / (n - before))
    best = scores.max()
    if best <= limit:
        return None
    return int(before[np.argmax(scores >= best * (1 - 1e-9))])


def shift_points(values: np.ndarray, least: int, limit: float) -> list[int]:
    """Borders of the final segments of a series, its two ends included."""
    borders, open_ = [0, len(values)], [(0, len(values))]
    while open_:
        a, b = open_.pop()
        split = _best_split(values[a:b], least, limit)
        if split is not None:
            borders.append(a + split)
            open_ += [(a, a + split), (a + split, b)]
    return sorted(borders)


def sensor_shifts(spark: SparkSession, tables_dir: str, least_values: int = 7, limit: float = 20.0) -> DataFrame:
    """Dates on which the level of a station's humidity, wind or pressure changes for good.

    A record of daily means is split where the means on both sides differ most against the
    record's spread, and the parts are split again, until no split stands out. ``limit`` is
    in squared standard deviations, weighted by the values on both sides. Returned are the
    date of the first value after each shift and the means of the segments beside it.

    Tasks get one station and measure each: a value a day, however often a station reports.
    """

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("formatted_date")
        values = table["value"].to_numpy()
        borders = shift_points(values, least_values, limit)
        means = [values[a:b].mean() for a, b in zip(borders, borders[1:])]
        found = table.take(pa.array(borders[1:-1], pa.int64()))
        return pa.table(
            {
                "station_id": found["station_id"],
                "measure": found["measure"],
                "shift_date": found["formatted_date"],
                "mean_before": pa.array(means[:-1], pa.float64()),
                "mean_after": pa.array(means[1:], pa.float64()),
            }
        )

    daily, _ = rollup_tables(spark, tables_dir, ids=False)
    return (
        daily.unpivot(["station_id", "formatted_date"], SHIFT_MEASURES, "measure", "value")
        .where("value IS NOT NULL")
        .groupBy("station_id", "measure")
        .applyInArrow(run, "station_id long, measure string, shift_date date, mean_before double, mean_after double")
    )


def temperature_trends(spark: SparkSession, tables_dir: str, least_days: int = 100, least_span: int = 730) -> DataFrame:
    """Each station's long-term temperature trend apart from its yearly cycle.

    Daily means are fitted by least squares with a line and a yearly sine wave. Stations with
    few days or under two years are left out, since their cycle can't be told from a trend.
    ``trend_std_error`` is the trend's standard error, ``cycle_range_c`` the difference
    between the warmest and the coldest time of the fitted year.
    """
    schema = "station_id long, days long, trend_c_per_decade double, trend_std_error double, cycle_range_c double"

    def run(table: pa.Table) -> pa.Table:
        day, value = table["day"].to_numpy().astype(float), table["t"].to_numpy()
        rows = []
        if len(day) >= least_days and day.max() - day.min() >= least_span:
            years = day / 365.25
            turn = 2 * np.pi * years
            # The line runs through the middle of the record, which changes no result but is exact.
            x = np.stack([np.ones(len(day)), years - years.mean(), np.cos(turn), np.sin(turn)], axis=1)
            fit, _, rank, _ = np.linalg.lstsq(x, value, rcond=None)
            if rank == 4:
                variance = ((value - x @ fit) ** 2).sum() / (len(day) - 4)
                error = math.sqrt(variance * np.linalg.inv(x.T @ x)[1, 1])
                rows.append((table["station_id"][0].as_py(), len(day), 10 * fit[1], 10 * error, 2 * math.hypot(*fit[2:])))
        columns = list(zip(*rows)) or [[]] * 5
        types = [pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.float64()]
        return pa.table([pa.array(c, t) for c, t in zip(columns, types)], names=[c.split()[0] for c in schema.split(", ")])

    daily, _ = rollup_tables(spark, tables_dir, ids=False)
    since_2000 = F.date_diff("formatted_date", F.lit("2000-01-01").cast("date")).alias("day")
    days = daily.where("avg_temperature_c IS NOT NULL").select("station_id", since_2000, F.col("avg_temperature_c").alias("t"))
    return days.groupBy("station_id").applyInArrow(run, schema)


def wind_return_levels(
    spark: SparkSession, tables_dir: str, periods: Sequence[int] = (2, 10, 50), least_dates: int = 15, least_months: int = 12
) -> DataFrame:
    """The wind speed that each station exceeds once in so many years on average.

    The strongest winds of its calendar months follow a Gumbel distribution, fitted by
    L-moments, which single outliers sway little. Months with few dates don't count, and
    winds beyond the plausible range are taken for faults.
    """
    months = (
        clean_frame(spark, tables_dir)
        .where(F.col("wind_speed_kmh").between(0, HIGHEST_WIND_KMH))
        .groupBy("station_id", "utc_date")  # at most 31 rows a month go on
        .agg(F.max("wind_speed_kmh").alias("wind"))
        .groupBy("station_id", F.year("utc_date").alias("year"), F.month("utc_date").alias("month"))
        .agg(F.max("wind").alias("wind"), F.count(F.lit(1)).alias("dates"))
        .where(F.col("dates") >= least_dates)
    )
    station = Window.partitionBy("station_id")
    ranked = months.select(
        "station_id", "wind", F.row_number().over(station.orderBy("wind")).alias("i"), F.count(F.lit(1)).over(station).alias("n")
    )
    moments = ranked.where(F.col("n") >= least_months).groupBy("station_id").agg(
        F.count(F.lit(1)).alias("months"),
        F.avg("wind").alias("b0"),
        F.avg(F.col("wind") * (F.col("i") - 1) / (F.col("n") - 1)).alias("b1"),
    )
    scale = (2 * F.col("b1") - F.col("b0")) / math.log(2)
    location = F.col("b0") - EULER_GAMMA * scale
    rare = -F.log(-F.log(1 - 1 / (12 * F.col("return_period_years"))))
    return moments.withColumn("return_period_years", F.explode(F.array(*[F.lit(p) for p in periods]))).select(
        "station_id", "return_period_years", "months", (location + scale * rare).alias("wind_speed_kmh")
    )


def like_for_like_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much warmer one year was than another, over the same stations and months only.

    A network that gains or loses stations would otherwise look like a change of climate.
    Each station and month that both years have weighs the same.
    """
    means = store(
        calendar_monthly_weather(spark, tables_dir).where("avg_temperature_c IS NOT NULL").select(
            "station_id", "month", "year", F.col("avg_temperature_c").alias("t")
        ),
        "monthly-means",
    )
    later = means.select("station_id", "month", F.col("year").alias("to_year"), F.col("t").alias("later"))
    return (
        means.join(later, ["station_id", "month"])
        .where("year < to_year")
        .groupBy(F.col("year").alias("from_year"), "to_year")
        .agg(
            F.count_distinct("station_id").alias("stations"),
            F.count(F.lit(1)).alias("station_months"),
            F.avg(F.col("later") - F.col("t")).alias("change_c"),
        )
    )
