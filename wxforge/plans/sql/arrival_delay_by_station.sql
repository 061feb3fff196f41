WITH t AS (
    SELECT w.station_id,
        CAST(floor((epoch_us(w.ingested_at) - epoch_us(w.observed_at)) / 1000000) AS BIGINT) AS d
    FROM {{timed_readings}} w
    WHERE w.observed_at IS NOT NULL
)
SELECT station_id, count(*) AS rows, median(CAST(d AS DOUBLE)) AS median_delay_s, max(d) AS max_delay_s,
    count(*) FILTER (WHERE d > 86400) AS rows_late_1d, count(*) FILTER (WHERE d > 2592000) AS rows_late_30d
FROM t GROUP BY station_id
