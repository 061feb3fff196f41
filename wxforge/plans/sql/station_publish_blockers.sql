WITH f AS (
    SELECT * FROM {{validation_report_by_station}} v WHERE severity = 'error' AND violations > 0
)
SELECT station_id, arg_min(check_order, check_order) AS first_failed_check,
    arg_min(table_name, check_order) AS table_name, arg_min(check_name, check_order) AS check_name,
    arg_min(column_name, check_order) AS column_name, arg_min(violations, check_order) AS violations,
    count(*) AS failed_checks
FROM f GROUP BY station_id
