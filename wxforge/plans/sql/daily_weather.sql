WITH days AS (
    SELECT station_id, utc_date AS formatted_date,
        avg(temperature_c) AS avg_temperature_c,
        avg(apparent_temperature_c) AS avg_apparent_temperature_c,
        avg(humidity) AS avg_humidity,
        avg(wind_speed_kmh) AS avg_wind_speed_kmh,
        avg(visibility_km) AS avg_visibility_km,
        avg(pressure_millibars) AS avg_pressure_millibars
    FROM {{clean_readings}} c
    GROUP BY station_id, utc_date
)
SELECT CAST(row_number() OVER (ORDER BY station_id, formatted_date) - 1 AS BIGINT) AS id, *,
    CASE
        WHEN avg_wind_speed_kmh IS NULL OR isnan(avg_wind_speed_kmh) THEN NULL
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
    END AS wind_strength
FROM days
