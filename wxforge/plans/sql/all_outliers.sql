SELECT 'daily_wind' AS check_name, 'daily' AS table_name, station_id,
    strftime(formatted_date, '%Y-%m-%d') AS period, avg_wind_speed_kmh AS value
FROM {{wind_speed_outliers}} w
UNION ALL
SELECT 'daily_seasonal', 'daily', station_id, strftime(formatted_date, '%Y-%m-%d'), avg_temperature_c
FROM {{seasonal_outliers_daily}} d
UNION ALL
SELECT 'monthly_seasonal', 'monthly', station_id, CAST(month AS VARCHAR), avg_temperature_c
FROM {{seasonal_outliers_monthly}} m
