WITH r AS (SELECT * FROM {{validation_report}} v),
f AS (SELECT min(check_order) FILTER (WHERE severity = 'error' AND violations > 0) AS first_failed FROM r),
counts AS (
    SELECT 'daily_published' AS table_name,
        (SELECT count(*) FROM daily_published) AS old_rows, (SELECT count(*) FROM {{daily_weather}} d) AS new_rows
    UNION ALL
    SELECT 'monthly_published', (SELECT count(*) FROM monthly_published), (SELECT count(*) FROM {{monthly_weather}} m)
)
SELECT table_name, f.first_failed IS NULL AS published,
    CAST(CASE WHEN f.first_failed IS NULL THEN new_rows ELSE old_rows END AS BIGINT) AS row_count,
    CAST(f.first_failed AS INTEGER) AS first_failed_check
FROM counts, f
