-- uses: request_events
SELECT feed, record_uniq, request.product, request.request_duration, request.additional
FROM request_events WHERE hour IS NOT NULL
