-- uses: request_events
SELECT feed, message_id, element_index, raw_time, event_time FROM request_events WHERE hour IS NULL
