WITH typed AS (
    SELECT w.station_id, w.observed_at, w.offset_minutes,
        CAST(substr(trim(w.formatted_date), 1, 10) AS DATE) AS local_date,
        w.summary, w.precip_type,
        CASE WHEN NOT isnan(w.temperature_c) THEN w.temperature_c END AS temperature_c,
        CASE WHEN NOT isnan(w.apparent_temperature_c) THEN w.apparent_temperature_c END AS apparent_temperature_c,
        CASE WHEN NOT isnan(w.humidity) THEN w.humidity END AS humidity,
        CASE WHEN NOT isnan(w.wind_speed_kmh) THEN w.wind_speed_kmh END AS wind_speed_kmh,
        CASE WHEN NOT isnan(w.wind_bearing_deg) THEN w.wind_bearing_deg END AS wind_bearing_deg,
        CASE WHEN NOT isnan(w.visibility_km) THEN w.visibility_km END AS visibility_km,
        CASE WHEN NOT isnan(w.cloud_cover) THEN w.cloud_cover END AS cloud_cover,
        CASE WHEN NOT isnan(w.pressure_millibars) THEN w.pressure_millibars END AS pressure_millibars,
        w.daily_summary
    FROM {{timed_readings}} w
), med AS (
    SELECT station_id, median(temperature_c) AS mt, median(humidity) AS mh, median(wind_speed_kmh) AS mw
    FROM typed GROUP BY station_id
), filled AS (
    SELECT t.station_id, t.observed_at, t.offset_minutes, t.local_date, t.summary, t.precip_type,
        coalesce(t.temperature_c, m.mt) AS temperature_c, t.apparent_temperature_c,
        coalesce(t.humidity, m.mh) AS humidity, coalesce(t.wind_speed_kmh, m.mw) AS wind_speed_kmh,
        t.wind_bearing_deg, t.visibility_km, t.cloud_cover, t.pressure_millibars, t.daily_summary
    FROM typed t LEFT JOIN med m USING (station_id) WHERE t.observed_at IS NOT NULL
), once AS (
    SELECT station_id, observed_at, summary, precip_type, temperature_c, apparent_temperature_c, humidity,
        wind_speed_kmh, wind_bearing_deg, visibility_km, cloud_cover, pressure_millibars, daily_summary,
        arg_max(local_date, CASE WHEN offset_minutes <> 0 THEN 1 ELSE 0 END) AS local_date
    FROM filled GROUP BY ALL
)
SELECT station_id, local_date, avg(temperature_c) AS avg_temperature_c, avg(humidity) AS avg_humidity,
    avg(wind_speed_kmh) AS avg_wind_speed_kmh, count(*) AS readings
FROM once GROUP BY station_id, local_date
