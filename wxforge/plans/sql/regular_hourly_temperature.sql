WITH once AS (
    SELECT DISTINCT station_id, observed_at, temperature_c FROM {{timed_readings}} r
    WHERE observed_at IS NOT NULL AND temperature_c IS NOT NULL AND NOT isnan(temperature_c)
), measured AS (
    SELECT station_id, date_trunc('hour', observed_at) AS last, avg(temperature_c) AS t1 FROM once GROUP BY 1, 2
), linked AS (
    SELECT *, lag(last) OVER w AS before, lag(t1) OVER w AS t0
    FROM measured WINDOW w AS (PARTITION BY station_id ORDER BY last)
), listed AS (
    SELECT *, unnest(generate_series(coalesce(before + INTERVAL 1 HOUR, last), last, INTERVAL 1 HOUR)) AS hour FROM linked
)
SELECT station_id, hour,
    CASE WHEN hour = last THEN t1
        WHEN epoch(last) - epoch(before) <= 6 * 3600
        THEN t0 + (t1 - t0) * (epoch(hour) - epoch(before)) / (epoch(last) - epoch(before)) END AS temperature_c,
    CASE WHEN hour = last THEN 'measured'
        WHEN epoch(last) - epoch(before) <= 6 * 3600 THEN 'interpolated' ELSE 'missing' END AS source
FROM listed
