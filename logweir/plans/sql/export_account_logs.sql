-- uses: access_logs_rebuild
SELECT account_id, event_time, array_to_string(list_transform(
    [strftime(event_time - INTERVAL 7 HOUR, '%Y-%m-%d %H:%M:%S.%g'), client_ip, method, uri_request, http_version,
        response_code::VARCHAR, response_size::VARCHAR, referrer, user_agent],
    lambda field: if(field != '', regexp_replace(field, '[\t\r\n]', ' ', 'g'), '-')), chr(9)) AS line
FROM access_logs_rebuild WHERE account_id IS NOT NULL
