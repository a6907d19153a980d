-- uses: request_events
SELECT feed, message_id, element_index, request.response_code, request.response_size, request.request_duration
FROM request_events WHERE hour IS NULL
