WITH RECURSIVE spells AS MATERIALIZED (
    SELECT station_id, date_trunc('hour', observed_at) AS hour, max(wind_speed_kmh) AS wind,
        any_value(latitude) AS latitude, any_value(longitude) AS longitude
    FROM {{clean_readings}} c JOIN stations USING (station_id)
    WHERE wind_speed_kmh / 3.6 > 17.15e0 AND wind_speed_kmh <= 150
        AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
    GROUP BY 1, 2
), links AS MATERIALIZED (
    SELECT a.station_id AS s, a.hour AS h, b.station_id AS s2, b.hour AS h2
    FROM spells a JOIN spells b ON abs(date_diff('hour', a.hour, b.hour)) <= 3
    WHERE a.station_id = b.station_id OR 2 * 6371 * asin(sqrt(least(1,
        sin(radians(b.latitude - a.latitude) / 2) ** 2 + cos(radians(a.latitude)) * cos(radians(b.latitude))
        * sin(radians(b.longitude - a.longitude) / 2) ** 2))) < 300
), reached AS (
    SELECT station_id, hour, station_id AS s, hour AS h FROM spells
    UNION
    SELECT r.station_id, r.hour, l.s2, l.h2 FROM reached r JOIN links l USING (s, h)
), storms AS (
    SELECT station_id, hour, min({'start': h, 'station': s}) AS first FROM reached GROUP BY ALL
)
SELECT first.start AS storm_start, first.station AS first_station_id, hour, count(*) AS stations,
    max(wind) AS peak_wind_kmh,
    arg_min(station_id, {'w': -wind, 's': station_id}) AS peak_station_id,
    arg_min(latitude, {'w': -wind, 's': station_id}) AS latitude,
    arg_min(longitude, {'w': -wind, 's': station_id}) AS longitude
FROM storms JOIN spells USING (station_id, hour)
GROUP BY first, hour
