WITH m AS (SELECT max(high_water_mark) AS mark FROM etl_runs WHERE lower(trim(status)) = 'success')
SELECT station_id, CAST(observed_at AS DATE) AS formatted_date, count(*) AS new_rows, any_value(m.mark) AS resume_from
FROM {{timed_readings}} t, m
WHERE observed_at IS NOT NULL AND (m.mark IS NULL OR ingested_at > m.mark)
GROUP BY station_id, CAST(observed_at AS DATE)
