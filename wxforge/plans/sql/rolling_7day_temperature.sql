SELECT station_id, formatted_date,
    avg(avg_temperature_c) OVER w AS rolling_avg_temperature_c,
    CAST(count(*) OVER w AS INTEGER) AS days_in_window
FROM {{daily_weather}} d
WINDOW w AS (PARTITION BY station_id ORDER BY formatted_date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
