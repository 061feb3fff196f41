WITH i AS (
    SELECT DISTINCT station_id, observed_at FROM {{timed_readings}} r
    WHERE observed_at IS NOT NULL AND ingested_at <= observed_at + INTERVAL 7 DAY
), g AS (
    SELECT *, CASE WHEN lag(observed_at) OVER w IS NULL
                     OR observed_at - lag(observed_at) OVER w > INTERVAL 3 HOUR THEN 1 ELSE 0 END AS new_session
    FROM i WINDOW w AS (PARTITION BY station_id ORDER BY observed_at)
), s AS (
    SELECT *, sum(new_session) OVER (PARTITION BY station_id ORDER BY observed_at) AS session FROM g
)
SELECT station_id, min(observed_at) AS session_start, max(observed_at) AS session_end, count(*) AS readings
FROM s GROUP BY station_id, session
