WITH r AS (
    SELECT year, month, station_id, avg_temperature_c,
        row_number() OVER (PARTITION BY year, month ORDER BY avg_temperature_c DESC, station_id) AS rank
    FROM {{calendar_monthly_weather}} c WHERE avg_temperature_c IS NOT NULL
)
SELECT year, month, CAST(rank AS INTEGER) AS rank, station_id, avg_temperature_c FROM r WHERE rank <= 3
