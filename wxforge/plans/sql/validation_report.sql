WITH d AS (SELECT * FROM {{daily_weather}} x),
m AS (SELECT * FROM {{monthly_weather}} y),
ds AS (
    SELECT *,
        CASE WHEN month(formatted_date) IN (12, 1, 2) THEN -50 WHEN month(formatted_date) IN (3, 4, 5) THEN -15
             WHEN month(formatted_date) IN (6, 7, 8) THEN 5 ELSE -15 END AS lo,
        CASE WHEN month(formatted_date) IN (12, 1, 2) THEN 15 WHEN month(formatted_date) IN (3, 4, 5) THEN 30
             WHEN month(formatted_date) IN (6, 7, 8) THEN 50 ELSE 30 END AS hi
    FROM d
), ms AS (
    SELECT *,
        CASE WHEN month IN (12, 1, 2) THEN -50 WHEN month IN (3, 4, 5) THEN -15
             WHEN month IN (6, 7, 8) THEN 5 ELSE -15 END AS lo,
        CASE WHEN month IN (12, 1, 2) THEN 15 WHEN month IN (3, 4, 5) THEN 30
             WHEN month IN (6, 7, 8) THEN 50 ELSE 30 END AS hi
    FROM m
), counts AS (
    SELECT 1 AS o, count(*) FILTER (WHERE formatted_date IS NULL) AS v FROM ds
    UNION ALL SELECT 2, count(*) FILTER (WHERE avg_temperature_c IS NULL) FROM ds
    UNION ALL SELECT 3, count(*) FILTER (WHERE avg_apparent_temperature_c IS NULL) FROM ds
    UNION ALL SELECT 4, count(*) FILTER (WHERE avg_humidity IS NULL) FROM ds
    UNION ALL SELECT 5, count(*) FILTER (WHERE avg_wind_speed_kmh IS NULL) FROM ds
    UNION ALL SELECT 6, count(*) FILTER (WHERE avg_visibility_km IS NULL) FROM ds
    UNION ALL SELECT 7, count(*) FILTER (WHERE avg_pressure_millibars IS NULL) FROM ds
    UNION ALL SELECT 8, count(*) FILTER (WHERE NOT coalesce(avg_temperature_c BETWEEN -50 AND 50, false)) FROM ds
    UNION ALL SELECT 9, count(*) FILTER (WHERE NOT coalesce(avg_humidity BETWEEN 0 AND 1, false)) FROM ds
    UNION ALL SELECT 10, count(*) FILTER (WHERE NOT coalesce(avg_wind_speed_kmh BETWEEN 0 AND 150, false)) FROM ds
    UNION ALL SELECT 11, count(*) FILTER (WHERE avg_wind_speed_kmh > 150) FROM ds
    UNION ALL SELECT 12, count(*) FILTER (WHERE avg_temperature_c < lo OR avg_temperature_c > hi) FROM ds
    UNION ALL SELECT 13, count(*) FILTER (WHERE month IS NULL) FROM ms
    UNION ALL SELECT 14, count(*) FILTER (WHERE avg_temperature_c IS NULL) FROM ms
    UNION ALL SELECT 15, count(*) FILTER (WHERE avg_apparent_temperature_c IS NULL) FROM ms
    UNION ALL SELECT 16, count(*) FILTER (WHERE avg_humidity IS NULL) FROM ms
    UNION ALL SELECT 17, count(*) FILTER (WHERE avg_visibility_km IS NULL) FROM ms
    UNION ALL SELECT 18, count(*) FILTER (WHERE avg_pressure_millibars IS NULL) FROM ms
    UNION ALL SELECT 19, count(*) FILTER (WHERE NOT coalesce(avg_temperature_c BETWEEN -50 AND 50, false)) FROM ms
    UNION ALL SELECT 20, count(*) FILTER (WHERE NOT coalesce(avg_humidity BETWEEN 0 AND 1, false)) FROM ms
    UNION ALL SELECT 21, count(*) FILTER (WHERE avg_temperature_c < lo OR avg_temperature_c > hi) FROM ms
), checks(o, table_name, check_name, column_name, severity) AS (
    VALUES
    (1, 'daily', 'not_null', 'formatted_date', 'error'),
    (2, 'daily', 'not_null', 'avg_temperature_c', 'error'),
    (3, 'daily', 'not_null', 'avg_apparent_temperature_c', 'error'),
    (4, 'daily', 'not_null', 'avg_humidity', 'error'),
    (5, 'daily', 'not_null', 'avg_wind_speed_kmh', 'error'),
    (6, 'daily', 'not_null', 'avg_visibility_km', 'error'),
    (7, 'daily', 'not_null', 'avg_pressure_millibars', 'error'),
    (8, 'daily', 'range', 'avg_temperature_c', 'error'),
    (9, 'daily', 'range', 'avg_humidity', 'error'),
    (10, 'daily', 'range', 'avg_wind_speed_kmh', 'error'),
    (11, 'daily', 'threshold', 'avg_wind_speed_kmh', 'warning'),
    (12, 'daily', 'seasonal', 'avg_temperature_c', 'warning'),
    (13, 'monthly', 'not_null', 'month', 'error'),
    (14, 'monthly', 'not_null', 'avg_temperature_c', 'error'),
    (15, 'monthly', 'not_null', 'avg_apparent_temperature_c', 'error'),
    (16, 'monthly', 'not_null', 'avg_humidity', 'error'),
    (17, 'monthly', 'not_null', 'avg_visibility_km', 'error'),
    (18, 'monthly', 'not_null', 'avg_pressure_millibars', 'error'),
    (19, 'monthly', 'range', 'avg_temperature_c', 'error'),
    (20, 'monthly', 'range', 'avg_humidity', 'error'),
    (21, 'monthly', 'seasonal', 'avg_temperature_c', 'warning')
)
SELECT CAST(c.o AS INTEGER) AS check_order, table_name, check_name, column_name, severity,
    CAST(v AS BIGINT) AS violations, v = 0 AS passed
FROM checks c JOIN counts USING (o)
