SELECT lower(trim(status)) AS status, count(*) AS runs, count(*) FILTER (WHERE attempt > 1) AS retries,
    max(scheduled_for) AS last_scheduled_for, count(*) FILTER (WHERE finished_at IS NULL) AS unfinished
FROM etl_runs GROUP BY 1
