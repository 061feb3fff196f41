"""Column names, rules and thresholds of the weather ETL.

Every rule and threshold the jobs apply lives here as plain data, so
operators take them as arguments and callers can override them.
"""

from __future__ import annotations

# The twelve reading columns, in the order of the source CSV.
READING_COLUMNS = [
    "formatted_date",
    "summary",
    "precip_type",
    "temperature_c",
    "apparent_temperature_c",
    "humidity",
    "wind_speed_kmh",
    "wind_bearing_deg",
    "visibility_km",
    "cloud_cover",
    "pressure_millibars",
    "daily_summary",
]

TEXT_COLUMNS = ["formatted_date", "summary", "precip_type", "daily_summary"]

MEASURE_COLUMNS = [
    "temperature_c",
    "apparent_temperature_c",
    "humidity",
    "wind_speed_kmh",
    "wind_bearing_deg",
    "visibility_km",
    "cloud_cover",
    "pressure_millibars",
]

# Columns whose gaps are filled with the series' exact median.
FILLED_COLUMNS = ["temperature_c", "humidity", "wind_speed_kmh"]

# Source CSV headers and the column each one becomes.
CSV_HEADERS = {
    "Formatted Date": "formatted_date",
    "Summary": "summary",
    "Precip Type": "precip_type",
    "Temperature (C)": "temperature_c",
    "Apparent Temperature (C)": "apparent_temperature_c",
    "Humidity": "humidity",
    "Wind Speed (km/h)": "wind_speed_kmh",
    "Wind Bearing (degrees)": "wind_bearing_deg",
    "Visibility (km)": "visibility_km",
    "Cloud Cover": "cloud_cover",
    "Pressure (millibars)": "pressure_millibars",
    "Daily Summary": "daily_summary",
}

# Headers a landed file must carry to be usable at all.
REQUIRED_CSV_HEADERS = [
    "Formatted Date",
    "Precip Type",
    "Temperature (C)",
    "Apparent Temperature (C)",
    "Humidity",
    "Wind Speed (km/h)",
    "Visibility (km)",
    "Pressure (millibars)",
]

# Field texts that mean "missing" in landed CSV files (an empty field is missing too).
MISSING_TOKENS = ["NA", "NaN", "nan", "null", "NULL", "N/A", "n/a", "#N/A", "None", "<NA>"]

# Daily means and the output names of the daily table, in table order.
DAILY_MEANS = {
    "temperature_c": "avg_temperature_c",
    "apparent_temperature_c": "avg_apparent_temperature_c",
    "humidity": "avg_humidity",
    "wind_speed_kmh": "avg_wind_speed_kmh",
    "visibility_km": "avg_visibility_km",
    "pressure_millibars": "avg_pressure_millibars",
}

# Month-of-year means: the daily ones without wind speed.
MONTHLY_MEANS = {k: v for k, v in DAILY_MEANS.items() if k != "wind_speed_kmh"}

# Wind-strength labels with the cut point on the unrounded daily mean speed in m/s.
# A speed takes the label of the last test that holds. The cut points reproduce
# "round to 0.1 m/s, then look the band up", so the gaps between bands are unreachable.
WIND_BANDS = [
    ("Calm", ">", -0.05),
    ("Light Air", ">=", 1.55),
    ("Light Breeze", ">=", 3.35),
    ("Gentle Breeze", ">=", 5.45),
    ("Moderate Breeze", ">=", 7.95),
    ("Fresh Breeze", ">=", 10.75),
    ("Strong Breeze", ">", 13.85),
    ("Near Gale", ">", 17.15),
    ("Gale", ">=", 20.75),
    ("Strong Gale", ">", 24.45),
    ("Storm", ">", 28.45),
    ("Violent Storm", ">", 32.65),
]

# Columns that must not be missing, per table (the gate's order).
DAILY_NOT_NULL = [
    "formatted_date",
    "avg_temperature_c",
    "avg_apparent_temperature_c",
    "avg_humidity",
    "avg_wind_speed_kmh",
    "avg_visibility_km",
    "avg_pressure_millibars",
]
MONTHLY_NOT_NULL = [
    "month",
    "avg_temperature_c",
    "avg_apparent_temperature_c",
    "avg_humidity",
    "avg_visibility_km",
    "avg_pressure_millibars",
]

# Inclusive allowed ranges, in checking order.
DAILY_RANGES = [
    ("avg_temperature_c", -50.0, 50.0),
    ("avg_humidity", 0.0, 1.0),
    ("avg_wind_speed_kmh", 0.0, 150.0),
]
MONTHLY_RANGES = [
    ("avg_temperature_c", -50.0, 50.0),
    ("avg_humidity", 0.0, 1.0),
]

# High-wind warning threshold on the daily mean, km/h.
WIND_WARNING_KMH = 150.0

# Seasons in report order: name, months, allowed mean temperature (inclusive), in deg C.
SEASONS = [
    ("Winter", (12, 1, 2), -50.0, 15.0),
    ("Spring", (3, 4, 5), -15.0, 30.0),
    ("Summer", (6, 7, 8), 5.0, 50.0),
    ("Autumn", (9, 10, 11), -15.0, 30.0),
]

# The 16 compass points, clockwise from north, each 22.5 degrees wide.
COMPASS_POINTS = [
    "N", "NNE", "NE", "ENE", "E", "ESE", "SE", "SSE",
    "S", "SSW", "SW", "WSW", "W", "WNW", "NW", "NNW",
]
