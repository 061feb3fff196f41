WITH d AS (SELECT * FROM {{daily_weather}} x),
m AS (SELECT * FROM {{monthly_weather}} y),
stations AS (SELECT station_id FROM d UNION SELECT station_id FROM m),
dc AS (
    SELECT station_id,
        count(*) FILTER (WHERE formatted_date IS NULL) AS v1,
        count(*) FILTER (WHERE avg_temperature_c IS NULL) AS v2,
        count(*) FILTER (WHERE avg_apparent_temperature_c IS NULL) AS v3,
        count(*) FILTER (WHERE avg_humidity IS NULL) AS v4,
        count(*) FILTER (WHERE avg_wind_speed_kmh IS NULL) AS v5,
        count(*) FILTER (WHERE avg_visibility_km IS NULL) AS v6,
        count(*) FILTER (WHERE avg_pressure_millibars IS NULL) AS v7,
        count(*) FILTER (WHERE NOT coalesce(avg_temperature_c BETWEEN -50 AND 50, false)) AS v8,
        count(*) FILTER (WHERE NOT coalesce(avg_humidity BETWEEN 0 AND 1, false)) AS v9,
        count(*) FILTER (WHERE NOT coalesce(avg_wind_speed_kmh BETWEEN 0 AND 150, false)) AS v10,
        count(*) FILTER (WHERE avg_wind_speed_kmh > 150) AS v11,
        count(*) FILTER (WHERE CASE WHEN month(formatted_date) IN (12, 1, 2) THEN avg_temperature_c < -50 OR avg_temperature_c > 15
                                    WHEN month(formatted_date) IN (3, 4, 5) THEN avg_temperature_c < -15 OR avg_temperature_c > 30
                                    WHEN month(formatted_date) IN (6, 7, 8) THEN avg_temperature_c < 5 OR avg_temperature_c > 50
                                    ELSE avg_temperature_c < -15 OR avg_temperature_c > 30 END) AS v12
    FROM d GROUP BY station_id
), mc AS (
    SELECT station_id,
        count(*) FILTER (WHERE month IS NULL) AS v13,
        count(*) FILTER (WHERE avg_temperature_c IS NULL) AS v14,
        count(*) FILTER (WHERE avg_apparent_temperature_c IS NULL) AS v15,
        count(*) FILTER (WHERE avg_humidity IS NULL) AS v16,
        count(*) FILTER (WHERE avg_visibility_km IS NULL) AS v17,
        count(*) FILTER (WHERE avg_pressure_millibars IS NULL) AS v18,
        count(*) FILTER (WHERE NOT coalesce(avg_temperature_c BETWEEN -50 AND 50, false)) AS v19,
        count(*) FILTER (WHERE NOT coalesce(avg_humidity BETWEEN 0 AND 1, false)) AS v20,
        count(*) FILTER (WHERE CASE WHEN month IN (12, 1, 2) THEN avg_temperature_c < -50 OR avg_temperature_c > 15
                                    WHEN month IN (3, 4, 5) THEN avg_temperature_c < -15 OR avg_temperature_c > 30
                                    WHEN month IN (6, 7, 8) THEN avg_temperature_c < 5 OR avg_temperature_c > 50
                                    ELSE avg_temperature_c < -15 OR avg_temperature_c > 30 END) AS v21
    FROM m GROUP BY station_id
), joined AS (
    SELECT s.station_id, dc.* EXCLUDE (station_id), mc.* EXCLUDE (station_id)
    FROM stations s LEFT JOIN dc USING (station_id) LEFT JOIN mc USING (station_id)
), wide AS (
    SELECT station_id, coalesce(COLUMNS('^v[0-9]+$'), 0) FROM joined
), long AS (
    UNPIVOT wide ON COLUMNS('^v[0-9]+$') INTO NAME k VALUE v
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
SELECT station_id, CAST(c.o AS INTEGER) AS check_order, table_name, check_name, column_name, severity,
    CAST(coalesce(v, 0) AS BIGINT) AS violations
FROM checks c JOIN (
    SELECT station_id, CAST(substr(k, 2) AS INTEGER) AS o, v FROM long
) l ON l.o = c.o
