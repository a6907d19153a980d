-- uses: request_events
SELECT feed, message_id, element_index,
    trunc((epoch_us(received_at) // 1000 - epoch_ms(event_time)) / 60000)::BIGINT AS minutes_to_queue
FROM request_events WHERE hour IS NULL AND event_time IS NOT NULL
