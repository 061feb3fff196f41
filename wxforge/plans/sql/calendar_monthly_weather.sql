WITH c AS (SELECT *, CAST(year(utc_date) AS INTEGER) AS year FROM {{clean_readings}} x),
months AS (
    SELECT station_id, year, month,
        avg(temperature_c) AS avg_temperature_c,
        avg(apparent_temperature_c) AS avg_apparent_temperature_c,
        avg(humidity) AS avg_humidity,
        avg(visibility_km) AS avg_visibility_km,
        avg(pressure_millibars) AS avg_pressure_millibars
    FROM c GROUP BY station_id, year, month
), votes AS (
    SELECT station_id, year, month, precip_type, count(*) AS n
    FROM c WHERE precip_type IS NOT NULL GROUP BY ALL
), ranked AS (
    SELECT *, max(n) OVER (PARTITION BY station_id, year, month) AS top FROM votes
), modes AS (
    SELECT station_id, year, month, CASE WHEN count(*) = 1 THEN max(precip_type) END AS mode_precip_type
    FROM ranked WHERE n = top GROUP BY station_id, year, month
)
SELECT m.*, d.mode_precip_type FROM months m LEFT JOIN modes d USING (station_id, year, month)
