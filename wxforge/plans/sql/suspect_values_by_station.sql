SELECT station_id, count(*) AS rows,
    count(*) FILTER (WHERE pressure_millibars = 0 AND NOT isnan(pressure_millibars)) AS pressure_zero,
    count(*) FILTER (WHERE humidity > 1 AND NOT isnan(humidity)) AS humidity_above_one,
    count(*) FILTER (WHERE wind_speed_kmh > 150 AND NOT isnan(wind_speed_kmh)) AS wind_above_150,
    count(*) FILTER (WHERE visibility_km > 16.1 AND NOT isnan(visibility_km)) AS visibility_above_16_1
FROM weather_hourly GROUP BY station_id
