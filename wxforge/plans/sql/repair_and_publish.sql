WITH weather_hourly AS (
    SELECT * REPLACE (
        CASE WHEN humidity > 1 AND humidity <= 100 THEN humidity / 100 WHEN humidity BETWEEN 0 AND 1 THEN humidity END AS humidity,
        nullif(pressure_millibars, 0) AS pressure_millibars,
        CASE WHEN temperature_c BETWEEN -50 AND 50 THEN temperature_c END AS temperature_c,
        CASE WHEN wind_speed_kmh BETWEEN 0 AND 150 THEN wind_speed_kmh END AS wind_speed_kmh)
    FROM main.weather_hourly
), built AS (
    SELECT 'daily' AS table_name, station_id, strftime(formatted_date, '%Y-%m-%d') AS period,
        avg_temperature_c, avg_humidity, avg_wind_speed_kmh, avg_pressure_millibars,
        CASE WHEN avg_temperature_c IS NULL THEN 2 WHEN avg_apparent_temperature_c IS NULL THEN 3
             WHEN avg_humidity IS NULL THEN 4 WHEN avg_wind_speed_kmh IS NULL THEN 5
             WHEN avg_visibility_km IS NULL THEN 6 WHEN avg_pressure_millibars IS NULL THEN 7
             WHEN avg_temperature_c NOT BETWEEN -50 AND 50 THEN 8 WHEN avg_humidity NOT BETWEEN 0 AND 1 THEN 9
             WHEN avg_wind_speed_kmh NOT BETWEEN 0 AND 150 THEN 10 END AS first_failed_check
    FROM {{daily_weather}} d
    UNION ALL
    SELECT 'monthly', station_id, CAST(month AS VARCHAR), avg_temperature_c, avg_humidity, NULL, avg_pressure_millibars,
        CASE WHEN avg_temperature_c IS NULL THEN 14 WHEN avg_apparent_temperature_c IS NULL THEN 15
             WHEN avg_humidity IS NULL THEN 16 WHEN avg_visibility_km IS NULL THEN 17
             WHEN avg_pressure_millibars IS NULL THEN 18
             WHEN avg_temperature_c NOT BETWEEN -50 AND 50 THEN 19 WHEN avg_humidity NOT BETWEEN 0 AND 1 THEN 20 END
    FROM {{monthly_weather}} m
)
SELECT *, first_failed_check IS NULL AS published FROM built
