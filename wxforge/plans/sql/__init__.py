"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each file is a complete query over views named after the tables. ``{{clean_readings}}``,
``{{daily_weather}}`` and ``{{monthly_weather}}`` expand to the shared definitions, so
each query states its own logic only. Tests run these queries in DuckDB and compare them
with the Spark jobs.
"""

from __future__ import annotations

from importlib import resources

_SHARED = [
    "clean_readings",
    "daily_weather",
    "monthly_weather",
    "wind_speed_outliers",
    "seasonal_outliers_daily",
    "seasonal_outliers_monthly",
    "regular_hourly_temperature",
    "timed_readings",
    "observation_time_parse",
    "calendar_monthly_weather",
    "validation_report",
    "streaming_daily_weather",
    "validation_report_by_station",
]


def _raw(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text().strip().rstrip(";")


def sql_text(name: str) -> str:
    """The complete query ``name`` with shared definitions expanded."""
    text = _raw(name)
    for _ in range(6):
        for shared in _SHARED:
            token = "{{" + shared + "}}"
            if token in text:
                text = text.replace(token, "(" + _raw(shared) + ")")
    return text


def available() -> list[str]:
    return sorted(
        p.name[:-4]
        for p in resources.files(__package__).iterdir()
        if p.name.endswith(".sql")
    )
