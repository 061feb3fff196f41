SELECT time_bucket(INTERVAL 1 HOUR, ingested_at::TIMESTAMP) AS window_start, station_id, count(*) AS rows,
    count(*) FILTER (WHERE observed_at IS NOT NULL AND epoch_us(ingested_at) - epoch_us(observed_at) > 86400000000) AS late_rows
FROM {{timed_readings}} r GROUP BY ALL
