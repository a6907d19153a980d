-- uses: request_events
SELECT feed, message_id, element_index, request.* EXCLUDE (event_time, response_code, response_size, request_duration)
FROM request_events WHERE hour IS NULL
