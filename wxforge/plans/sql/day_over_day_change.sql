WITH p AS (
    SELECT station_id, formatted_date, avg_temperature_c,
        lag(formatted_date) OVER w AS previous_date,
        lag(avg_temperature_c) OVER w AS previous_t
    FROM {{daily_weather}} d
    WINDOW w AS (PARTITION BY station_id ORDER BY formatted_date)
)
SELECT station_id, formatted_date, previous_date,
    CAST(formatted_date - previous_date AS INTEGER) AS gap_days,
    avg_temperature_c - previous_t AS temperature_change_c
FROM p
