WITH q AS (
    SELECT station_id, observed_at, temperature_c, humidity, wind_speed_kmh, ingested_at,
        row_number() OVER (PARTITION BY station_id, observed_at ORDER BY ingested_at) AS rn
    FROM {{timed_readings}} r
    WHERE observed_at IS NOT NULL AND ingested_at <= observed_at + INTERVAL 7 DAY
)
SELECT station_id, observed_at, temperature_c, humidity, wind_speed_kmh, ingested_at FROM q WHERE rn = 1
