WITH p AS (
    SELECT *,
        regexp_matches(trim(formatted_date), '^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})(?:\.(\d{1,6}))?(?: ([+-])(\d{2}):?(\d{2}))?$') AS _ok,
        regexp_extract(trim(formatted_date), '^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})(?:\.(\d{1,6}))?(?: ([+-])(\d{2}):?(\d{2}))?$', ['t', 'f', 's', 'h', 'm']) AS _g
    FROM weather_hourly
), o AS (
    SELECT *,
        CASE WHEN _ok THEN CAST(CASE _g.s WHEN '' THEN 0
                                WHEN '-' THEN -(CAST(_g.h AS BIGINT) * 60 + CAST(_g.m AS BIGINT))
                                ELSE CAST(_g.h AS BIGINT) * 60 + CAST(_g.m AS BIGINT) END AS INTEGER) END AS offset_minutes
    FROM p
)
SELECT * EXCLUDE (_ok, _g),
    CASE WHEN _ok THEN strptime(_g.t, '%Y-%m-%d %H:%M:%S')
        + to_microseconds(CAST(rpad(_g.f, 6, '0') AS BIGINT)) - to_minutes(offset_minutes) END AS observed_at
FROM o
