WITH series AS MATERIALIZED (
    SELECT *, month(hour) AS m, hour(hour) AS h FROM {{regular_hourly_temperature}} r
), normals AS (
    SELECT station_id, m, h, avg(temperature_c) AS normal FROM series WHERE source = 'measured' GROUP BY ALL
), warmer AS (
    SELECT station_id, hour, temperature_c - normal AS warmer
    FROM series JOIN normals USING (station_id, m, h) WHERE source = 'measured'
), placed AS (
    SELECT station_id, radians(latitude) AS lat, radians(longitude) AS lon FROM stations
    WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
), near AS (
    SELECT a.station_id, b.station_id AS other, 2 * 6371 * asin(sqrt(least(1,
        sin((b.lat - a.lat) / 2) ** 2 + cos(a.lat) * cos(b.lat) * sin((b.lon - a.lon) / 2) ** 2))) AS km
    FROM placed a JOIN placed b ON a.station_id <> b.station_id
), filled AS (
    SELECT s.station_id, s.hour, any_value(n.normal) + sum((1 - km / 1200) * w.warmer) / sum(1 - km / 1200) AS t, count(*) AS n
    FROM series s JOIN normals n USING (station_id, m, h)
        JOIN near ON near.station_id = s.station_id AND km < 1200
        JOIN warmer w ON w.station_id = near.other AND w.hour = s.hour
    WHERE s.source = 'missing' GROUP BY ALL
)
SELECT s.station_id, s.hour, coalesce(s.temperature_c, f.t) AS temperature_c,
    CASE WHEN f.n > 0 THEN 'neighbours' ELSE s.source END AS source, coalesce(f.n, 0)::INT AS neighbours
FROM series s LEFT JOIN filled f USING (station_id, hour)
