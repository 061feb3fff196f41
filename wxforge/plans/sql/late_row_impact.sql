WITH t AS (
    SELECT station_id, observed_at, CAST(observed_at AS DATE) AS formatted_date, r.formatted_date AS time_text, summary, precip_type,
        CASE WHEN NOT isnan(temperature_c) THEN temperature_c END AS temperature_c,
        CASE WHEN NOT isnan(apparent_temperature_c) THEN apparent_temperature_c END AS apparent_temperature_c,
        CASE WHEN NOT isnan(humidity) THEN humidity END AS humidity,
        CASE WHEN NOT isnan(wind_speed_kmh) THEN wind_speed_kmh END AS wind_speed_kmh,
        CASE WHEN NOT isnan(wind_bearing_deg) THEN wind_bearing_deg END AS wind_bearing_deg,
        CASE WHEN NOT isnan(visibility_km) THEN visibility_km END AS visibility_km,
        CASE WHEN NOT isnan(cloud_cover) THEN cloud_cover END AS cloud_cover,
        CASE WHEN NOT isnan(pressure_millibars) THEN pressure_millibars END AS pressure_millibars,
        daily_summary,
        ingested_at <= CAST(CAST(observed_at AS DATE) AS TIMESTAMP) + INTERVAL 72 HOUR AS on_time
    FROM {{timed_readings}} r WHERE observed_at IS NOT NULL
), late AS (
    SELECT station_id, formatted_date, count(*) AS late_rows FROM t WHERE NOT on_time GROUP BY ALL
), alld AS (
    SELECT station_id, formatted_date, avg(temperature_c) AS a FROM (SELECT DISTINCT * EXCLUDE (on_time) FROM t) GROUP BY ALL
), ontime AS (
    SELECT station_id, formatted_date, avg(temperature_c) AS a FROM (SELECT DISTINCT * EXCLUDE (on_time) FROM t WHERE on_time) GROUP BY ALL
)
SELECT l.station_id, l.formatted_date, l.late_rows, alld.a AS avg_temperature_c_all, ontime.a AS avg_temperature_c_on_time
FROM late l LEFT JOIN alld USING (station_id, formatted_date) LEFT JOIN ontime USING (station_id, formatted_date)
