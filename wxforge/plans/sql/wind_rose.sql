WITH c AS (SELECT * FROM {{clean_readings}} x WHERE wind_bearing_deg IS NOT NULL),
s AS (
    SELECT station_id,
        list_extract(['N', 'NNE', 'NE', 'ENE', 'E', 'ESE', 'SE', 'SSE', 'S', 'SSW', 'SW', 'WSW', 'W', 'WNW', 'NW', 'NNW'],
            CAST(floor((((wind_bearing_deg % 360) + 360) % 360 + 11.25) % 360 / 22.5) AS INTEGER) + 1) AS sector,
        CASE
            WHEN wind_speed_kmh IS NULL THEN NULL
            WHEN wind_speed_kmh / 3.6 > 32.65e0 THEN 'Violent Storm'
            WHEN wind_speed_kmh / 3.6 > 28.45e0 THEN 'Storm'
            WHEN wind_speed_kmh / 3.6 > 24.45e0 THEN 'Strong Gale'
            WHEN wind_speed_kmh / 3.6 >= 20.75e0 THEN 'Gale'
            WHEN wind_speed_kmh / 3.6 > 17.15e0 THEN 'Near Gale'
            WHEN wind_speed_kmh / 3.6 > 13.85e0 THEN 'Strong Breeze'
            WHEN wind_speed_kmh / 3.6 >= 10.75e0 THEN 'Fresh Breeze'
            WHEN wind_speed_kmh / 3.6 >= 7.95e0 THEN 'Moderate Breeze'
            WHEN wind_speed_kmh / 3.6 >= 5.45e0 THEN 'Gentle Breeze'
            WHEN wind_speed_kmh / 3.6 >= 3.35e0 THEN 'Light Breeze'
            WHEN wind_speed_kmh / 3.6 >= 1.55e0 THEN 'Light Air'
            WHEN wind_speed_kmh / 3.6 > -0.05e0 THEN 'Calm'
        END AS wind_strength
    FROM c
)
SELECT station_id, sector, wind_strength, count(*) AS readings FROM s GROUP BY ALL
