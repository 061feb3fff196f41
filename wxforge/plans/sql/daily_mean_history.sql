WITH marks AS (
    SELECT high_water_mark AS mark, min(run_id) AS run_id FROM etl_runs
    WHERE lower(trim(status)) = 'success' AND high_water_mark IS NOT NULL GROUP BY 1
), once AS (
    SELECT station_id, observed_at, summary, precip_type, temperature_c, apparent_temperature_c, humidity,
        wind_speed_kmh, wind_bearing_deg, visibility_km, cloud_cover, pressure_millibars, daily_summary,
        min(ingested_at) AS arrived
    FROM {{timed_readings}} r WHERE observed_at IS NOT NULL GROUP BY ALL
), loaded AS (
    SELECT o.station_id, CAST(o.observed_at AS DATE) AS formatted_date, m.mark, m.run_id,
        CASE WHEN NOT isnan(o.temperature_c) THEN o.temperature_c END AS t
    FROM once o ASOF JOIN marks m ON o.arrived <= m.mark
), per_load AS (
    SELECT station_id, formatted_date, mark, run_id, count(*) AS n, sum(t) AS total, count(t) AS n_t
    FROM loaded GROUP BY ALL
)
SELECT station_id, formatted_date, CAST(row_number() OVER w AS INTEGER) AS version, run_id,
    mark AS valid_from, lead(mark) OVER w AS valid_to,
    CAST(sum(n) OVER w AS BIGINT) AS readings,
    CASE WHEN sum(n_t) OVER w > 0 THEN sum(total) OVER w / sum(n_t) OVER w END AS avg_temperature_c
FROM per_load WINDOW w AS (PARTITION BY station_id, formatted_date ORDER BY mark)
