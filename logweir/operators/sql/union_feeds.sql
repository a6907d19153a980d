-- uses: request_events
SELECT feed, message_id, record_uniq, request.* FROM request_events
