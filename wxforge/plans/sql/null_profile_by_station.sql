WITH cols(column_name, pos) AS (
    VALUES ('formatted_date', 1), ('summary', 2), ('precip_type', 3), ('temperature_c', 4),
    ('apparent_temperature_c', 5), ('humidity', 6), ('wind_speed_kmh', 7), ('wind_bearing_deg', 8),
    ('visibility_km', 9), ('cloud_cover', 10), ('pressure_millibars', 11), ('daily_summary', 12)
), agg AS (
    SELECT station_id, count(*) AS rows,
        [count(*) FILTER (WHERE formatted_date IS NULL),
         count(*) FILTER (WHERE summary IS NULL),
         count(*) FILTER (WHERE precip_type IS NULL),
         count(*) FILTER (WHERE temperature_c IS NULL OR isnan(temperature_c)),
         count(*) FILTER (WHERE apparent_temperature_c IS NULL OR isnan(apparent_temperature_c)),
         count(*) FILTER (WHERE humidity IS NULL OR isnan(humidity)),
         count(*) FILTER (WHERE wind_speed_kmh IS NULL OR isnan(wind_speed_kmh)),
         count(*) FILTER (WHERE wind_bearing_deg IS NULL OR isnan(wind_bearing_deg)),
         count(*) FILTER (WHERE visibility_km IS NULL OR isnan(visibility_km)),
         count(*) FILTER (WHERE cloud_cover IS NULL OR isnan(cloud_cover)),
         count(*) FILTER (WHERE pressure_millibars IS NULL OR isnan(pressure_millibars)),
         count(*) FILTER (WHERE daily_summary IS NULL)] AS missing,
        [0, 0, 0,
         count(*) FILTER (WHERE isnan(temperature_c)),
         count(*) FILTER (WHERE isnan(apparent_temperature_c)),
         count(*) FILTER (WHERE isnan(humidity)),
         count(*) FILTER (WHERE isnan(wind_speed_kmh)),
         count(*) FILTER (WHERE isnan(wind_bearing_deg)),
         count(*) FILTER (WHERE isnan(visibility_km)),
         count(*) FILTER (WHERE isnan(cloud_cover)),
         count(*) FILTER (WHERE isnan(pressure_millibars)),
         0] AS nans
    FROM weather_hourly GROUP BY station_id
)
SELECT station_id, column_name, rows, CAST(missing[pos] AS BIGINT) AS missing, CAST(nans[pos] AS BIGINT) AS nan_values
FROM agg, cols
