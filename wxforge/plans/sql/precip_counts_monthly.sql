WITH g AS (SELECT station_id, month, precip_type, count(*) AS readings FROM {{clean_readings}} x GROUP BY ALL)
SELECT *, readings / sum(readings) OVER (PARTITION BY station_id, month) AS share FROM g
