SELECT station_id, utc_date, count(DISTINCT observed_at) AS readings,
    CAST(count(DISTINCT hour(observed_at)) AS INTEGER) AS hours_with_data,
    CAST(24 - count(DISTINCT hour(observed_at)) AS INTEGER) AS missing_hours
FROM {{clean_readings}} x GROUP BY station_id, utc_date
