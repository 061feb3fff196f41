WITH t AS (
    SELECT w.*
    FROM {{timed_readings}} w
), r AS (
    SELECT *, row_number() OVER (PARTITION BY station_id, observed_at ORDER BY ingested_at DESC) AS rn
    FROM t WHERE observed_at IS NOT NULL
)
SELECT station_id, observed_at, summary, precip_type, temperature_c, apparent_temperature_c, humidity,
    wind_speed_kmh, wind_bearing_deg, visibility_km, cloud_cover, pressure_millibars, daily_summary, ingested_at
FROM r WHERE rn = 1
