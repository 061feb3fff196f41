SELECT station_id,
    median(CASE WHEN NOT isnan(temperature_c) THEN temperature_c END) AS median_temperature_c,
    median(CASE WHEN NOT isnan(humidity) THEN humidity END) AS median_humidity,
    median(CASE WHEN NOT isnan(wind_speed_kmh) THEN wind_speed_kmh END) AS median_wind_speed_kmh
FROM weather_hourly
GROUP BY station_id
