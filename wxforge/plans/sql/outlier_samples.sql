WITH w AS (
    SELECT 'daily_wind' AS check_name, station_id, strftime(formatted_date, '%Y-%m-%d') AS period,
        avg_wind_speed_kmh AS value,
        row_number() OVER (ORDER BY station_id, formatted_date) AS r, count(*) OVER () AS total
    FROM {{wind_speed_outliers}} a
), d AS (
    SELECT 'daily_seasonal', station_id, strftime(formatted_date, '%Y-%m-%d'), avg_temperature_c,
        report_order, count(*) OVER ()
    FROM {{seasonal_outliers_daily}} b
), m AS (
    SELECT 'monthly_seasonal', station_id, CAST(month AS VARCHAR), avg_temperature_c,
        report_order, count(*) OVER ()
    FROM {{seasonal_outliers_monthly}} c
), u AS (SELECT * FROM w UNION ALL SELECT * FROM d UNION ALL SELECT * FROM m)
SELECT check_name, CAST(r AS INTEGER) AS sample_rank, station_id, period, value, CAST(total AS BIGINT) AS total_count
FROM u WHERE r <= 5
