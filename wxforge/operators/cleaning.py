"""From raw readings to the clean readings both rollups share.

Order matters: parse times, fill gaps with the series'
exact medians (taken over all raw rows, repeats and rows without a time included), then
drop repeated readings, so rows that filling made equal collapse too.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxforge import config
from wxforge.functions import nan_to_null, observed_at, utc_date
from wxforge.operators.quantiles import exact_medians
from wxforge.session import join_small

# Columns compared when dropping repeats, besides the series key and observed_at.
VALUE_COLUMNS = [c for c in config.READING_COLUMNS if c != "formatted_date"]


def typed_readings(raw: DataFrame, series: Sequence[str] = ("station_id",)) -> DataFrame:
    """Add ``observed_at`` (UTC) and turn NaN measures into nulls; other columns kept."""
    extra = [c for c in raw.columns if c not in set(series) | set(config.READING_COLUMNS)]
    return raw.select(
        *series,
        "formatted_date",
        observed_at("formatted_date").alias("observed_at"),
        *[
            nan_to_null(c).alias(c) if c in config.MEASURE_COLUMNS else F.col(c)
            for c in config.READING_COLUMNS
            if c != "formatted_date"
        ],
        *extra,
    )


def fill_with_medians(
    df: DataFrame,
    series: Sequence[str] = ("station_id",),
    columns: Sequence[str] = config.FILLED_COLUMNS,
    medians: DataFrame | None = None,
) -> DataFrame:
    """Fill missing values of ``columns`` with the series' exact median of that column.

    ``medians`` are those of ``exact_medians``, if the caller has them already."""
    series = list(series)
    if medians is None:
        medians = exact_medians(df, series, columns)
    medians = medians.select(*series, *[F.col(f"median_{c}").alias(f"_median_{c}") for c in columns])
    filled = join_small(df, medians, series, "left")
    return filled.select(
        *[
            F.coalesce(F.col(c), F.col(f"_median_{c}")).alias(c) if c in columns else F.col(c)
            for c in df.columns
        ]
    )


def drop_repeated_readings(
    df: DataFrame, series: Sequence[str] = ("station_id",)
) -> DataFrame:
    """One row per distinct (series, observed_at, reading values); rows without a time go.

    The text spelling of the time and the arrival time are not compared, so re-sends and
    the same instant written with another offset collapse. Nulls compare equal.
    """
    keep = list(series) + ["observed_at"] + VALUE_COLUMNS
    return df.where(F.col("observed_at").isNotNull()).select(*keep).distinct()


def with_utc_keys(df: DataFrame) -> DataFrame:
    return df.withColumn("utc_date", utc_date("observed_at")).withColumn(
        "month", F.month("utc_date")
    )


def clean_readings(
    raw: DataFrame, series: Sequence[str] = ("station_id",), medians: DataFrame | None = None
) -> DataFrame:
    """Parsed, median-filled, de-duplicated readings with their UTC date and month."""
    typed = typed_readings(raw, series)
    filled = fill_with_medians(typed, series, medians=medians)
    return with_utc_keys(drop_repeated_readings(filled, series))
