"""Daily and month-of-year rollups of clean readings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wxforge import config
from wxforge.functions import wind_strength
from wxforge.operators.ordering import with_ordered_id


def means(columns: dict[str, str]) -> list[Column]:
    """``avg`` of each reading column under its output name (nulls skipped)."""
    return [F.avg(src).alias(dst) for src, dst in columns.items()]


def unique_mode(
    df: DataFrame, group: Sequence[str], value, out: str = "mode", weight: str | None = None
) -> DataFrame:
    """The value held by strictly more rows than any other, per group; null on a tie.

    ``value`` is a column name or expression; missing values do not vote. With
    ``weight`` each row counts that many votes (for input that is already counted).
    Counting is a partial aggregate keyed by the value, so a large group spreads over
    many tasks; only the few distinct values per group meet in the window.
    """
    group = list(group)
    v = F.col(value) if isinstance(value, str) else value
    votes = F.sum(weight) if weight else F.count(F.lit(1))
    counts = (
        df.select(*group, v.alias("_value"), *([weight] if weight else []))
        .where(F.col("_value").isNotNull())
        .groupBy(*group, "_value")
        .agg(votes.alias("_votes"))
    )
    top = counts.withColumn("_top", F.max("_votes").over(Window.partitionBy(*group))).where(
        F.col("_votes") == F.col("_top")
    )
    return top.groupBy(*group).agg(F.when(F.count(F.lit(1)) == 1, F.max("_value")).alias(out))


def day_partials(clean: DataFrame, series: Sequence[str] = ("station_id",)) -> DataFrame:
    """Clean readings summed to (series, UTC date, exact precipitation text): readings,
    and the sum and count of each daily measure.

    Every rollup is derived from this one aggregate, so the readings are shuffled once
    (as map-side partial sums), and a busy station's rows spread over its days."""
    sums = []
    for src in config.DAILY_MEANS:
        sums.append(F.sum(src).alias(f"_s_{src}"))
        sums.append(F.count(src).alias(f"_n_{src}"))
    return clean.groupBy(*series, F.col("utc_date").alias("formatted_date"), "precip_type").agg(
        F.count(F.lit(1)).alias("_rows"), *sums
    )


def _means_from(columns: dict[str, str]) -> list[Column]:
    out = []
    for src, dst in columns.items():
        n = F.sum(f"_n_{src}")
        out.append(F.when(n > 0, F.sum(f"_s_{src}") / n).alias(dst))
    return out


def daily_from_partials(partials: DataFrame, series: Sequence[str] = ("station_id",)) -> DataFrame:
    return (
        partials.groupBy(*series, "formatted_date")
        .agg(*_means_from(config.DAILY_MEANS))
        .withColumn("wind_strength", wind_strength("avg_wind_speed_kmh"))
    )


def monthly_from_partials(
    partials: DataFrame, series: Sequence[str] = ("station_id",), calendar: bool = False
) -> DataFrame:
    """Month-of-year (or, with ``calendar``, year and month) means and unique mode."""
    keys = list(series) + (["year"] if calendar else []) + ["month"]
    dated = partials.withColumn("month", F.month("formatted_date"))
    if calendar:
        dated = dated.withColumn("year", F.year("formatted_date"))
    per_text = dated.groupBy(*keys, "precip_type").agg(
        F.sum("_rows").alias("_votes"),
        *[F.sum(f"_{k}_{src}").alias(f"_{k}_{src}") for src in config.MONTHLY_MEANS for k in ("s", "n")],
    )
    # The top vote count per group comes from a window over the same partitioning the
    # final aggregate uses, so the per-text rows are read once and shuffled once.
    voting = F.col("precip_type").isNotNull()
    top = F.max(F.when(voting, F.col("_votes"))).over(Window.partitionBy(*keys))
    winners = voting & (F.col("_votes") == F.col("_top"))
    return per_text.withColumn("_top", top).groupBy(*keys).agg(
        *_means_from(config.MONTHLY_MEANS),
        F.when(F.count_if(winners) == 1, F.max(F.when(winners, F.col("precip_type")))).alias("mode_precip_type"),
    )


def daily_rollup(clean: DataFrame, series: Sequence[str] = ("station_id",)) -> DataFrame:
    """Per series and UTC date: six means and the wind-strength label (no id)."""
    return daily_from_partials(day_partials(clean, series), series)


def monthly_rollup(clean: DataFrame, series: Sequence[str] = ("station_id",)) -> DataFrame:
    """Per series and month of year (all years pooled): five means and the unique mode."""
    return monthly_from_partials(day_partials(clean, series), series)


def with_daily_id(rollup: DataFrame, series: Sequence[str] = ("station_id",)) -> DataFrame:
    keys = list(series) + ["formatted_date"]
    return with_ordered_id(rollup, keys).select(
        "id", *keys, *config.DAILY_MEANS.values(), "wind_strength"
    )


def with_monthly_id(rollup: DataFrame, series: Sequence[str] = ("station_id",)) -> DataFrame:
    keys = list(series) + ["month"]
    return with_ordered_id(rollup, keys).select(
        "id", *keys, *config.MONTHLY_MEANS.values(), "mode_precip_type"
    )


def daily_table(clean: DataFrame, series: Sequence[str] = ("station_id",)) -> DataFrame:
    """The daily table: positional id in (series, date) order, then the rollup."""
    keys = list(series) + ["formatted_date"]
    return with_ordered_id(daily_rollup(clean, series), keys).select(
        "id", *keys, *config.DAILY_MEANS.values(), "wind_strength"
    )


def monthly_table(clean: DataFrame, series: Sequence[str] = ("station_id",)) -> DataFrame:
    """The month-of-year table: positional id in (series, month) order, then the rollup."""
    keys = list(series) + ["month"]
    return with_ordered_id(monthly_rollup(clean, series), keys).select(
        "id", *keys, *config.MONTHLY_MEANS.values(), "mode_precip_type"
    )
