WITH q AS (
    SELECT station_id, observed_at, wind_speed_kmh, ingested_at,
        row_number() OVER (PARTITION BY station_id, observed_at ORDER BY ingested_at) AS rn
    FROM {{timed_readings}} r
    WHERE observed_at IS NOT NULL AND wind_speed_kmh > 150 AND NOT isnan(wind_speed_kmh)
)
SELECT station_id, observed_at, wind_speed_kmh, ingested_at AS alert_at FROM q WHERE rn = 1
