WITH n AS (SELECT * FROM {{daily_weather}} d), o AS (SELECT * FROM daily_published),
j AS (
    SELECT coalesce(n.station_id, o.station_id) AS station_id, coalesce(n.formatted_date, o.formatted_date) AS formatted_date,
        n.station_id IS NOT NULL AS in_new, o.station_id IS NOT NULL AS in_old,
        list_filter([
            CASE WHEN NOT (n.avg_temperature_c IS NULL AND o.avg_temperature_c IS NULL) AND (n.avg_temperature_c IS NULL OR o.avg_temperature_c IS NULL OR abs(n.avg_temperature_c - o.avg_temperature_c) > 1e-9 * greatest(abs(n.avg_temperature_c), abs(o.avg_temperature_c))) THEN 'avg_temperature_c' END,
            CASE WHEN NOT (n.avg_apparent_temperature_c IS NULL AND o.avg_apparent_temperature_c IS NULL) AND (n.avg_apparent_temperature_c IS NULL OR o.avg_apparent_temperature_c IS NULL OR abs(n.avg_apparent_temperature_c - o.avg_apparent_temperature_c) > 1e-9 * greatest(abs(n.avg_apparent_temperature_c), abs(o.avg_apparent_temperature_c))) THEN 'avg_apparent_temperature_c' END,
            CASE WHEN NOT (n.avg_humidity IS NULL AND o.avg_humidity IS NULL) AND (n.avg_humidity IS NULL OR o.avg_humidity IS NULL OR abs(n.avg_humidity - o.avg_humidity) > 1e-9 * greatest(abs(n.avg_humidity), abs(o.avg_humidity))) THEN 'avg_humidity' END,
            CASE WHEN NOT (n.avg_wind_speed_kmh IS NULL AND o.avg_wind_speed_kmh IS NULL) AND (n.avg_wind_speed_kmh IS NULL OR o.avg_wind_speed_kmh IS NULL OR abs(n.avg_wind_speed_kmh - o.avg_wind_speed_kmh) > 1e-9 * greatest(abs(n.avg_wind_speed_kmh), abs(o.avg_wind_speed_kmh))) THEN 'avg_wind_speed_kmh' END,
            CASE WHEN NOT (n.avg_visibility_km IS NULL AND o.avg_visibility_km IS NULL) AND (n.avg_visibility_km IS NULL OR o.avg_visibility_km IS NULL OR abs(n.avg_visibility_km - o.avg_visibility_km) > 1e-9 * greatest(abs(n.avg_visibility_km), abs(o.avg_visibility_km))) THEN 'avg_visibility_km' END,
            CASE WHEN NOT (n.avg_pressure_millibars IS NULL AND o.avg_pressure_millibars IS NULL) AND (n.avg_pressure_millibars IS NULL OR o.avg_pressure_millibars IS NULL OR abs(n.avg_pressure_millibars - o.avg_pressure_millibars) > 1e-9 * greatest(abs(n.avg_pressure_millibars), abs(o.avg_pressure_millibars))) THEN 'avg_pressure_millibars' END,
            CASE WHEN n.wind_strength IS DISTINCT FROM o.wind_strength THEN 'wind_strength' END
        ], lambda x: x IS NOT NULL) AS cols
    FROM n FULL OUTER JOIN o ON n.station_id = o.station_id AND n.formatted_date = o.formatted_date
)
SELECT station_id, formatted_date,
    CASE WHEN in_new AND NOT in_old THEN 'added' WHEN in_old AND NOT in_new THEN 'removed'
         WHEN len(cols) > 0 THEN 'changed' ELSE 'same' END AS change,
    CASE WHEN in_new AND in_old THEN cols ELSE []::VARCHAR[] END AS changed_columns
FROM j
