-- The trend is that of the parts of temperature and time which the yearly wave leaves over,
-- found by taking out cosine and sine one after the other.
WITH days AS (
    SELECT station_id, formatted_date, avg_temperature_c AS y, (formatted_date - DATE '2000-01-01') / 365.25 AS t
    FROM {{daily_weather}} d WHERE avg_temperature_c IS NOT NULL
), waves AS (
    SELECT *, cos(2 * pi() * t) AS c, sin(2 * pi() * t) AS s FROM days
    WINDOW w AS (PARTITION BY station_id)
    QUALIFY count(*) OVER w >= 100 AND max(formatted_date) OVER w - min(formatted_date) OVER w >= 730
), a AS (
    SELECT station_id, regr_slope(y, c) AS yc, regr_slope(t, c) AS tc, regr_slope(s, c) AS sc,
        avg(y) AS y0, avg(t) AS t0, avg(s) AS s0, avg(c) AS c0
    FROM waves GROUP BY 1
), no_cosine AS (
    SELECT station_id, c - c0 AS c, y - y0 - yc * (c - c0) AS y, t - t0 - tc * (c - c0) AS t, s - s0 - sc * (c - c0) AS s
    FROM waves JOIN a USING (station_id)
), b AS (
    SELECT station_id, sum(y * s) / sum(s * s) AS ys, sum(t * s) / sum(s * s) AS ts FROM no_cosine GROUP BY 1
), left_over AS (
    SELECT station_id, y - ys * s AS y, t - ts * s AS t FROM no_cosine JOIN b USING (station_id)
), trends AS (
    SELECT station_id, count(*) AS days, sum(y * t) / sum(t * t) AS slope, sum(y * y) AS yy, sum(t * t) AS tt FROM left_over GROUP BY 1
)
SELECT station_id, days, 10 * slope AS trend_c_per_decade,
    10 * sqrt((yy - slope * slope * tt) / (days - 4) / tt) AS trend_std_error,
    2 * sqrt((ys - slope * ts) ** 2 + (yc - slope * tc - (ys - slope * ts) * sc) ** 2) AS cycle_range_c
FROM trends JOIN a USING (station_id) JOIN b USING (station_id)
