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
        daily_summary
    FROM {{timed_readings}} r
    WHERE observed_at IS NOT NULL
        AND ingested_at <= CAST(CAST(observed_at AS DATE) AS TIMESTAMP) + INTERVAL 72 HOUR
), d AS (SELECT DISTINCT * FROM t),
g AS (
    SELECT station_id, formatted_date,
        avg(temperature_c) AS avg_temperature_c, avg(apparent_temperature_c) AS avg_apparent_temperature_c,
        avg(humidity) AS avg_humidity, avg(wind_speed_kmh) AS avg_wind_speed_kmh,
        avg(visibility_km) AS avg_visibility_km, avg(pressure_millibars) AS avg_pressure_millibars,
        count(*) AS readings
    FROM d GROUP BY station_id, formatted_date
)
SELECT station_id, formatted_date, avg_temperature_c, avg_apparent_temperature_c, avg_humidity,
    avg_wind_speed_kmh, avg_visibility_km, avg_pressure_millibars,
    CASE
        WHEN avg_wind_speed_kmh IS NULL THEN NULL
        WHEN avg_wind_speed_kmh / 3.6 > 32.65e0 THEN 'Violent Storm'
        WHEN avg_wind_speed_kmh / 3.6 > 28.45e0 THEN 'Storm'
        WHEN avg_wind_speed_kmh / 3.6 > 24.45e0 THEN 'Strong Gale'
        WHEN avg_wind_speed_kmh / 3.6 >= 20.75e0 THEN 'Gale'
        WHEN avg_wind_speed_kmh / 3.6 > 17.15e0 THEN 'Near Gale'
        WHEN avg_wind_speed_kmh / 3.6 > 13.85e0 THEN 'Strong Breeze'
        WHEN avg_wind_speed_kmh / 3.6 >= 10.75e0 THEN 'Fresh Breeze'
        WHEN avg_wind_speed_kmh / 3.6 >= 7.95e0 THEN 'Moderate Breeze'
        WHEN avg_wind_speed_kmh / 3.6 >= 5.45e0 THEN 'Gentle Breeze'
        WHEN avg_wind_speed_kmh / 3.6 >= 3.35e0 THEN 'Light Breeze'
        WHEN avg_wind_speed_kmh / 3.6 >= 1.55e0 THEN 'Light Air'
        WHEN avg_wind_speed_kmh / 3.6 > -0.05e0 THEN 'Calm'
    END AS wind_strength,
    readings
FROM g
