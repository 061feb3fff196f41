SELECT p.station_id, p.formatted_date, p.offset_minutes,
    CASE WHEN s.observes_dst THEN [s.utc_offset_minutes, s.utc_offset_minutes + 60] ELSE [s.utc_offset_minutes] END AS expected_minutes
FROM {{observation_time_parse}} p JOIN stations s USING (station_id)
WHERE p.observed_at IS NOT NULL
    AND NOT list_contains(CASE WHEN s.observes_dst THEN [s.utc_offset_minutes, s.utc_offset_minutes + 60] ELSE [s.utc_offset_minutes] END, p.offset_minutes)
