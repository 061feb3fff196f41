"""Data-quality checks on the daily and monthly tables.

Checks are data (a list of ``Check``), each turned into one ``count_if`` predicate, so a
whole table is checked in a single aggregate pass and every check reports a count, not
just the first failure. Error checks are gates; warnings never block publishing.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wxforge import config
from wxforge.functions.weather import season_bounds, season_of_month, season_order
from wxforge.operators.ordering import with_ordered_id

ERROR = "error"
WARNING = "warning"


@dataclass(frozen=True)
class Check:
    table_name: str
    check_name: str
    column_name: str
    severity: str
    violation: Column


def seasonal_violation(value: str, month: Column) -> Column:
    """Strictly outside the season's bounds; a value on a bound or missing is fine."""
    lo, hi = season_bounds(season_of_month(month))
    return (F.col(value) < lo) | (F.col(value) > hi)


def table_checks(
    table_name: str,
    not_null: Sequence[str],
    ranges: Sequence[tuple[str, float, float]],
    month: Column,
    wind_threshold: float | None = None,
    seasonal_column: str = "avg_temperature_c",
) -> list[Check]:
    """The checks of one table, in checking order."""
    checks = [Check(table_name, "not_null", c, ERROR, F.col(c).isNull()) for c in not_null]
    checks += [
        Check(table_name, "range", c, ERROR, ~F.coalesce(F.col(c).between(lo, hi), F.lit(False)))
        for c, lo, hi in ranges
    ]
    if wind_threshold is not None:
        checks.append(
            Check(table_name, "threshold", "avg_wind_speed_kmh", WARNING,
                  F.col("avg_wind_speed_kmh") > F.lit(wind_threshold))
        )
    checks.append(
        Check(table_name, "seasonal", seasonal_column, WARNING,
              seasonal_violation(seasonal_column, month))
    )
    return checks


def daily_checks(wind_threshold: float = config.WIND_WARNING_KMH) -> list[Check]:
    return table_checks(
        "daily", config.DAILY_NOT_NULL, config.DAILY_RANGES,
        F.month("formatted_date"), wind_threshold,
    )


def monthly_checks() -> list[Check]:
    return table_checks("monthly", config.MONTHLY_NOT_NULL, config.MONTHLY_RANGES, F.col("month"))


def _report_rows(df: DataFrame, checks: list[Check], first_order: int, group: Sequence[str]) -> DataFrame:
    counts = [F.count_if(ch.violation).alias(f"_v{i}") for i, ch in enumerate(checks)]
    agg = df.groupBy(*group).agg(*counts) if group else df.agg(*counts)
    rows = F.array(
        *[
            F.struct(
                F.lit(first_order + i).cast("int").alias("check_order"),
                F.lit(ch.table_name).alias("table_name"),
                F.lit(ch.check_name).alias("check_name"),
                F.lit(ch.column_name).alias("column_name"),
                F.lit(ch.severity).alias("severity"),
                F.coalesce(F.col(f"_v{i}"), F.lit(0)).cast("long").alias("violations"),
            )
            for i, ch in enumerate(checks)
        ]
    )
    return agg.select(*group, F.inline(rows))


def validation_report(daily: DataFrame, monthly: DataFrame) -> DataFrame:
    """All checks over both tables, one row per check and column in checking order."""
    dchecks, mchecks = daily_checks(), monthly_checks()
    report = _report_rows(daily, dchecks, 1, []).unionByName(
        _report_rows(monthly, mchecks, 1 + len(dchecks), [])
    )
    return report.withColumn("passed", F.col("violations") == 0)


def validation_report_by(daily: DataFrame, monthly: DataFrame, group: Sequence[str]) -> DataFrame:
    """The same checks evaluated per group (e.g. per station); zeros where a group has no
    rows in one of the tables."""
    group = list(group)
    dchecks, mchecks = daily_checks(), monthly_checks()
    keys = daily.select(*group).unionByName(monthly.select(*group)).distinct()
    d = _report_rows(daily, dchecks, 1, group)
    m = _report_rows(monthly, mchecks, 1 + len(dchecks), group)
    found = d.unionByName(m).select(*group, "check_order", "violations")
    every_check = F.array(
        *[
            F.struct(
                F.lit(i).cast("int").alias("check_order"),
                F.lit(ch.table_name).alias("table_name"),
                F.lit(ch.check_name).alias("check_name"),
                F.lit(ch.column_name).alias("column_name"),
                F.lit(ch.severity).alias("severity"),
            )
            for i, ch in enumerate(dchecks + mchecks, start=1)
        ]
    )
    grid = keys.select(*group, F.inline(every_check))
    return grid.join(found, group + ["check_order"], "left").select(
        *group, "check_order", "table_name", "check_name", "column_name", "severity",
        F.coalesce("violations", F.lit(0)).cast("long").alias("violations"),
    )


def first_failed_gate(report_rows: list) -> int | None:
    """check_order of the first failed error check, or None when every gate passes."""
    failed = [r["check_order"] for r in report_rows if r["severity"] == ERROR and r["violations"] > 0]
    return min(failed) if failed else None


class ValidationError(ValueError):
    """A gate failed; the message names the first failed check in checking order."""


def enforce_gates(report: DataFrame) -> list:
    """Collect the (small, fixed-size) report and raise on the first failed error check."""
    rows = sorted(report.collect(), key=lambda r: r["check_order"])
    first = first_failed_gate(rows)
    if first is not None:
        r = next(x for x in rows if x["check_order"] == first)
        raise ValidationError(
            f"Validation failed: check {first} ({r['table_name']} {r['check_name']} on "
            f"{r['column_name']}) found {r['violations']} violations"
        )
    return rows


def wind_outliers(daily: DataFrame, threshold: float = config.WIND_WARNING_KMH) -> DataFrame:
    """Daily rows whose mean wind speed is strictly above the threshold."""
    return daily.where(F.col("avg_wind_speed_kmh") > F.lit(threshold)).select(
        "station_id", "formatted_date", "avg_wind_speed_kmh"
    )


def _seasonal_candidates(df: DataFrame, key: str, month: Column, series: str) -> DataFrame:
    season = season_of_month(month)
    return (
        df.withColumn("season", season)
        .where(seasonal_violation("avg_temperature_c", month))
        .withColumn("_season_order", season_order("season"))
        .select("_season_order", series, key, "season", "avg_temperature_c")
    )


def seasonal_outliers(df: DataFrame, key: str, month: Column, series: str = "station_id") -> DataFrame:
    """Rows strictly outside their season's bounds, numbered in report order (season,
    then series, then key) from 1."""
    cand = _seasonal_candidates(df, key, month, series)
    numbered = with_ordered_id(cand, ["_season_order", series, key], "report_order")
    return numbered.select(
        (F.col("report_order") + 1).alias("report_order"), series, key, "season", "avg_temperature_c"
    )


def seasonal_candidates_ordered(df: DataFrame, key: str, month: Column, series: str = "station_id"):
    """Seasonal outliers with the columns that define report order (no numbering)."""
    return _seasonal_candidates(df, key, month, series)
