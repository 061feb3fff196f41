WITH t AS (
    SELECT w.station_id, w.observed_at
    FROM {{timed_readings}} w
)
SELECT station_id, count(*) AS rows, min(observed_at) AS first_observed_at, max(observed_at) AS last_observed_at
FROM t WHERE station_id NOT IN (SELECT station_id FROM stations) GROUP BY station_id
