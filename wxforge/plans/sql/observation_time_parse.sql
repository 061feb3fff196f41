SELECT station_id, formatted_date, observed_at, CAST(observed_at AS DATE) AS utc_date,
    CAST(month(observed_at) AS INTEGER) AS month, offset_minutes
FROM {{timed_readings}} t
