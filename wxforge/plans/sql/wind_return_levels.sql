WITH months AS (
    SELECT station_id, date_trunc('month', utc_date) AS month, max(wind_speed_kmh) AS wind
    FROM {{clean_readings}} c WHERE wind_speed_kmh BETWEEN 0 AND 150
    GROUP BY ALL HAVING count(DISTINCT utc_date) >= 15
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY wind) AS i, count(*) OVER (PARTITION BY station_id) AS n FROM months
), moments AS (
    SELECT station_id, count(*) AS months, avg(wind) AS b0, sum(wind * (i - 1) / (n - 1)) / count(*) AS b1
    FROM ranked WHERE n >= 12 GROUP BY station_id
), fitted AS (
    SELECT *, (2 * b1 - b0) / ln(2) AS scale FROM moments
)
SELECT station_id, y::INT AS return_period_years, months,
    b0 - 0.5772156649 * scale - scale * ln(-ln(1 - 1 / (12.0 * y))) AS wind_speed_kmh
FROM fitted, (VALUES (2), (10), (50)) periods(y)
