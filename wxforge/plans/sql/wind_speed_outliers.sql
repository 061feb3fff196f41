SELECT station_id, formatted_date, avg_wind_speed_kmh
FROM {{daily_weather}} d
WHERE avg_wind_speed_kmh > 150
