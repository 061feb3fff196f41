SELECT d.station_id, d.formatted_date, d.avg_temperature_c, m.avg_temperature_c AS month_mean_c,
    d.avg_temperature_c - m.avg_temperature_c AS anomaly_c
FROM {{daily_weather}} d LEFT JOIN {{monthly_weather}} m
    ON m.station_id = d.station_id AND m.month = month(d.formatted_date)
