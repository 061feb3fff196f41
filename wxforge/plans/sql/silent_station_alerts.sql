WITH alive AS (
    SELECT DISTINCT station_id, ingested_at FROM {{timed_readings}} r
    WHERE observed_at IS NOT NULL AND ingested_at <= observed_at + INTERVAL 6 HOURS
), followed AS (
    SELECT *, lead(ingested_at) OVER (PARTITION BY station_id ORDER BY ingested_at) AS resumed_at FROM alive
)
SELECT station_id, ingested_at AS silent_since, ingested_at + INTERVAL 6 HOURS AS alert_at, resumed_at
FROM followed
WHERE coalesce(resumed_at, (SELECT max(ingested_at) FROM weather_hourly)) > ingested_at + INTERVAL 6 HOURS
