"""Column -> Column functions. All are built-in Spark expressions, so they stay inside
whole-stage code generation and behave the same in any session time zone."""

from wxforge.functions.time import (
    local_date_text,
    observed_at,
    offset_minutes,
    utc_date,
)
from wxforge.functions.values import missing_to_null, nan_to_null, same_double
from wxforge.functions.weather import (
    compass_sector,
    kmh_to_ms,
    season_of_month,
    wind_strength,
)

__all__ = [
    "compass_sector",
    "kmh_to_ms",
    "local_date_text",
    "missing_to_null",
    "nan_to_null",
    "observed_at",
    "offset_minutes",
    "same_double",
    "season_of_month",
    "utc_date",
    "wind_strength",
]
