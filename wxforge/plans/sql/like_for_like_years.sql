WITH means AS (SELECT station_id, month, year, avg_temperature_c AS t FROM {{calendar_monthly_weather}} c WHERE avg_temperature_c IS NOT NULL)
SELECT a.year AS from_year, b.year AS to_year, count(DISTINCT a.station_id) AS stations, count(*) AS station_months, avg(b.t - a.t) AS change_c
FROM means a JOIN means b USING (station_id, month) WHERE a.year < b.year GROUP BY ALL
