SELECT station_id, formatted_date, wind_speed_kmh,
    CASE WHEN NOT isnan(wind_speed_kmh) THEN round_even(wind_speed_kmh / 3.6, 1) END AS wind_speed_ms
FROM weather_hourly
