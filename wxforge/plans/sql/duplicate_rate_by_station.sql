WITH t AS (
    SELECT w.*
    FROM {{timed_readings}} w
), e AS (SELECT station_id, count(*) AS rows, count(*) - count(DISTINCT (formatted_date, summary, precip_type, temperature_c,
        apparent_temperature_c, humidity, wind_speed_kmh, wind_bearing_deg, visibility_km, cloud_cover,
        pressure_millibars, daily_summary, ingested_at)) AS exact_copies
    FROM t GROUP BY station_id
), a AS (
    SELECT station_id, count(DISTINCT ingested_at) - 1 AS extra FROM t
    GROUP BY station_id, formatted_date, summary, precip_type, temperature_c, apparent_temperature_c, humidity,
        wind_speed_kmh, wind_bearing_deg, visibility_km, cloud_cover, pressure_millibars, daily_summary
), s AS (
    SELECT station_id, count(DISTINCT formatted_date) - 1 AS extra FROM t WHERE observed_at IS NOT NULL
    GROUP BY station_id, observed_at, summary, precip_type, temperature_c, apparent_temperature_c, humidity,
        wind_speed_kmh, wind_bearing_deg, visibility_km, cloud_cover, pressure_millibars, daily_summary
)
SELECT e.station_id, e.rows, e.exact_copies,
    coalesce((SELECT sum(extra) FROM a WHERE a.station_id = e.station_id), 0)::BIGINT AS resent_copies,
    coalesce((SELECT sum(extra) FROM s WHERE s.station_id = e.station_id), 0)::BIGINT AS spelling_copies
FROM e
