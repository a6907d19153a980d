-- uses: request_events
SELECT request.*, strftime(own_hour, '%Y%m%d%H') AS job_id FROM request_events WHERE in_own_folder
