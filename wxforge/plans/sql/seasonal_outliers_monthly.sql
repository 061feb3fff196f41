WITH s AS (
    SELECT station_id, month, avg_temperature_c,
        CASE WHEN month IN (12, 1, 2) THEN 'Winter' WHEN month IN (3, 4, 5) THEN 'Spring'
             WHEN month IN (6, 7, 8) THEN 'Summer' ELSE 'Autumn' END AS season
    FROM {{monthly_weather}} m
), b AS (
    SELECT *,
        CASE season WHEN 'Winter' THEN 1 WHEN 'Spring' THEN 2 WHEN 'Summer' THEN 3 ELSE 4 END AS so,
        CASE season WHEN 'Winter' THEN -50 WHEN 'Spring' THEN -15 WHEN 'Summer' THEN 5 ELSE -15 END AS lo,
        CASE season WHEN 'Winter' THEN 15 WHEN 'Spring' THEN 30 WHEN 'Summer' THEN 50 ELSE 30 END AS hi
    FROM s
)
SELECT CAST(row_number() OVER (ORDER BY so, station_id, month) AS BIGINT) AS report_order,
    station_id, month, season, avg_temperature_c
FROM b WHERE avg_temperature_c < lo OR avg_temperature_c > hi
