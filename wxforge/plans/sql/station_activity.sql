WITH c AS (SELECT * FROM {{clean_readings}} x),
a AS (
    SELECT c.station_id, count(*) AS clean_rows, min(observed_at) AS first_observed_at,
        max(observed_at) AS last_observed_at, count(DISTINCT utc_date) AS days_with_data,
        count(*) FILTER (WHERE utc_date < s.opened_on) AS rows_before_opening
    FROM c JOIN stations s USING (station_id) GROUP BY c.station_id
)
SELECT s.station_id, s.station_code, trim(s.station_name) AS station_name,
    coalesce(a.clean_rows, 0) AS clean_rows, a.first_observed_at, a.last_observed_at,
    coalesce(a.days_with_data, 0) AS days_with_data, coalesce(a.rows_before_opening, 0) AS rows_before_opening
FROM stations s LEFT JOIN a USING (station_id)
