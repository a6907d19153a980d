-- uses: request_events
SELECT feed, request.uri_request, lenient_uri FROM request_events WHERE hour IS NOT NULL
