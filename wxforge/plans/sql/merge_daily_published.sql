WITH n AS (SELECT * EXCLUDE (id) FROM {{daily_weather}} d),
o AS (SELECT * EXCLUDE (id) FROM daily_published),
m AS (SELECT * FROM n UNION ALL SELECT o.* FROM o ANTI JOIN n USING (station_id, formatted_date))
SELECT CAST(row_number() OVER (ORDER BY station_id, formatted_date) - 1 AS BIGINT) AS id, * FROM m
