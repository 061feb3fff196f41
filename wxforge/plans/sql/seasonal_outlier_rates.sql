WITH s AS (
    SELECT station_id, avg_temperature_c,
        CASE WHEN month(formatted_date) IN (12, 1, 2) THEN 'Winter' WHEN month(formatted_date) IN (3, 4, 5) THEN 'Spring'
             WHEN month(formatted_date) IN (6, 7, 8) THEN 'Summer' ELSE 'Autumn' END AS season
    FROM {{daily_weather}} d
), b AS (
    SELECT *,
        CASE season WHEN 'Winter' THEN -50 WHEN 'Spring' THEN -15 WHEN 'Summer' THEN 5 ELSE -15 END AS lo,
        CASE season WHEN 'Winter' THEN 15 WHEN 'Spring' THEN 30 WHEN 'Summer' THEN 50 ELSE 30 END AS hi
    FROM s
)
SELECT station_id, season, count(*) AS days,
    count(*) FILTER (WHERE avg_temperature_c < lo OR avg_temperature_c > hi) AS outlier_days,
    count(*) FILTER (WHERE avg_temperature_c < lo OR avg_temperature_c > hi) / count(*) AS outlier_share
FROM b GROUP BY station_id, season
