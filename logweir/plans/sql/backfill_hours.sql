-- uses: access_logs_rebuild
SELECT job_id, count(*) AS row_count, min(event_time) AS first_event, max(event_time) AS last_event
FROM access_logs_rebuild WHERE job_id BETWEEN '2014111800' AND '2014120123' GROUP BY job_id
