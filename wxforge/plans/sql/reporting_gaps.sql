WITH i AS (SELECT DISTINCT station_id, observed_at FROM {{clean_readings}} x),
p AS (SELECT *, lag(observed_at) OVER (PARTITION BY station_id ORDER BY observed_at) AS prev FROM i)
SELECT station_id, prev AS gap_start, observed_at AS gap_end,
    (epoch_us(observed_at) - epoch_us(prev)) / 3.6e9 AS gap_hours
FROM p WHERE (epoch_us(observed_at) - epoch_us(prev)) / 3.6e9 > 6
