-- uses: request_events
SELECT * EXCLUDE (lenient_uri, spare_agent)
        REPLACE (coalesce(uri_request, lenient_uri) AS uri_request, coalesce(user_agent, spare_agent) AS user_agent),
    (uri_request IS NULL AND lenient_uri IS NOT NULL) OR (user_agent IS NULL AND spare_agent IS NOT NULL) AS repaired
FROM (
    SELECT request.*, strftime(own_hour, '%Y%m%d%H') AS job_id, proc_time_us, lenient_uri, spare_agent
    FROM request_events WHERE in_own_folder
)
