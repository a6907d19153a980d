WITH deliveries AS (
    SELECT 'access_messages' AS feed, * FROM access_messages
    UNION ALL SELECT 'cache_messages', * FROM cache_messages
    UNION ALL SELECT 'site_messages', * FROM site_messages
), judged AS (
    SELECT feed, message_id, (make_timestamp(epoch_us(received_at)) - INTERVAL 7 HOUR)::DATE AS received_day,
        contains("json", 'event_time_iso8601')
            AND message_id > min(message_id) OVER (PARTITION BY feed, "json") AS is_retry
    FROM deliveries
)
SELECT feed, received_day, count(*) AS deliveries, count(*) - count(DISTINCT message_id) AS redeliveries,
    count(DISTINCT message_id) FILTER (is_retry) AS retries
FROM judged GROUP BY feed, received_day
