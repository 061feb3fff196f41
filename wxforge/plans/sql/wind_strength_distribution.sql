SELECT station_id, wind_strength, count(*) AS days FROM {{daily_weather}} d GROUP BY ALL
