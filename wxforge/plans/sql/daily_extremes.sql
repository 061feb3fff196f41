SELECT station_id, utc_date AS formatted_date,
    min(temperature_c) AS min_temperature_c, max(temperature_c) AS max_temperature_c,
    max(wind_speed_kmh) AS max_wind_speed_kmh, min(visibility_km) AS min_visibility_km
FROM {{clean_readings}} x GROUP BY station_id, utc_date
