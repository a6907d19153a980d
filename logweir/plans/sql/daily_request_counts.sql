-- uses: access_logs_rebuild
SELECT (event_time - INTERVAL 7 HOUR)::DATE AS log_day, count(*) AS row_count, count(DISTINCT job_id) AS hour_count,
    min(event_time) AS first_event, max(event_time) AS last_event
FROM access_logs_rebuild GROUP BY log_day
