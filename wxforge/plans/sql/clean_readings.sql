WITH typed AS (
    SELECT
        station_id,
        formatted_date,
        regexp_extract(trim(formatted_date), '^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})(?:\.(\d{1,6}))?(?: ([+-])(\d{2}):?(\d{2}))?$', ['t', 'f', 's', 'h', 'm']) AS p,
        regexp_matches(trim(formatted_date), '^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})(?:\.(\d{1,6}))?(?: ([+-])(\d{2}):?(\d{2}))?$') AS ok,
        summary, precip_type,
        CASE WHEN NOT isnan(temperature_c) THEN temperature_c END AS temperature_c,
        CASE WHEN NOT isnan(apparent_temperature_c) THEN apparent_temperature_c END AS apparent_temperature_c,
        CASE WHEN NOT isnan(humidity) THEN humidity END AS humidity,
        CASE WHEN NOT isnan(wind_speed_kmh) THEN wind_speed_kmh END AS wind_speed_kmh,
        CASE WHEN NOT isnan(wind_bearing_deg) THEN wind_bearing_deg END AS wind_bearing_deg,
        CASE WHEN NOT isnan(visibility_km) THEN visibility_km END AS visibility_km,
        CASE WHEN NOT isnan(cloud_cover) THEN cloud_cover END AS cloud_cover,
        CASE WHEN NOT isnan(pressure_millibars) THEN pressure_millibars END AS pressure_millibars,
        daily_summary
    FROM weather_hourly
), timed AS (
    SELECT *,
        CASE WHEN ok THEN
            strptime(p.t, '%Y-%m-%d %H:%M:%S')
            + to_microseconds(CAST(rpad(p.f, 6, '0') AS BIGINT))
            - to_minutes(CASE p.s WHEN '' THEN 0
                                  WHEN '-' THEN -(CAST(p.h AS BIGINT) * 60 + CAST(p.m AS BIGINT))
                                  ELSE CAST(p.h AS BIGINT) * 60 + CAST(p.m AS BIGINT) END)
        END AS observed_at
    FROM typed
), medians AS (
    SELECT station_id,
        median(temperature_c) AS mt, median(humidity) AS mh, median(wind_speed_kmh) AS mw
    FROM timed GROUP BY station_id
), filled AS (
    SELECT DISTINCT
        t.station_id, t.observed_at, t.summary, t.precip_type,
        coalesce(t.temperature_c, m.mt) AS temperature_c,
        t.apparent_temperature_c,
        coalesce(t.humidity, m.mh) AS humidity,
        coalesce(t.wind_speed_kmh, m.mw) AS wind_speed_kmh,
        t.wind_bearing_deg, t.visibility_km, t.cloud_cover, t.pressure_millibars, t.daily_summary
    FROM timed t LEFT JOIN medians m USING (station_id)
    WHERE t.observed_at IS NOT NULL
)
SELECT *, CAST(observed_at AS DATE) AS utc_date, CAST(month(observed_at) AS INTEGER) AS month
FROM filled
