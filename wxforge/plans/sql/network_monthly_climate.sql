SELECT s.network, CAST(month(d.formatted_date) AS INTEGER) AS month,
    count(DISTINCT d.station_id) AS stations, count(*) AS station_days,
    avg(d.avg_temperature_c) AS avg_temperature_c
FROM {{daily_weather}} d JOIN stations s USING (station_id)
GROUP BY ALL
