-- uses: request_events
SELECT request.* FROM request_events WHERE hour IS NOT NULL
