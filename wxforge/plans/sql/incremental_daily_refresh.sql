SELECT * FROM {{daily_weather}} d
