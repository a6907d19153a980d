-- uses: request_events
SELECT event_time, strftime(own_hour, '%Y%m%d%H') AS hour_job_id, strftime(own_hour, '%Y%m%d') AS day_job_id
FROM request_events WHERE event_time IS NOT NULL
