WITH RECURSIVE days AS (
    SELECT station_id, formatted_date, avg_temperature_c AS t FROM {{daily_weather}} d WHERE avg_temperature_c IS NOT NULL
), links AS (
    SELECT a.station_id AS x, b.station_id AS y
    FROM days a JOIN days b ON a.formatted_date = b.formatted_date AND a.station_id <> b.station_id
    GROUP BY 1, 2
    HAVING count(*) >= 30 AND stddev_pop(a.t) > 0 AND stddev_pop(b.t) > 0 AND corr(a.t, b.t) BETWEEN 0.9 AND 1.1
), reached AS (
    SELECT DISTINCT station_id, station_id AS other FROM days
    UNION
    SELECT reached.station_id, links.y FROM reached JOIN links ON reached.other = links.x
)
SELECT station_id, min(other) AS component_id, count(*) AS component_size FROM reached GROUP BY station_id
