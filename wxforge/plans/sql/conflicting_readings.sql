WITH t AS (
    SELECT w.*
    FROM {{timed_readings}} w
), v AS (
    SELECT station_id, observed_at, summary, precip_type, temperature_c, apparent_temperature_c, humidity,
        wind_speed_kmh, wind_bearing_deg, visibility_km, cloud_cover, pressure_millibars, daily_summary,
        count(*) AS copies, min(ingested_at) AS f, max(ingested_at) AS l
    FROM t WHERE observed_at IS NOT NULL GROUP BY ALL
)
SELECT station_id, observed_at, count(*) AS versions, sum(copies)::BIGINT AS copies,
    min(f) AS first_ingested_at, max(l) AS last_ingested_at
FROM v GROUP BY station_id, observed_at HAVING count(*) >= 2
