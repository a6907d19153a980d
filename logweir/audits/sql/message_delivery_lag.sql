-- uses: request_events
SELECT feed, received_day, len(lags) AS events, lags[(len(lags) * 50 + 99) // 100] AS p50_ms,
    lags[(len(lags) * 99 + 99) // 100] AS p99_ms, lags[-1] AS max_ms, after_hour_end
FROM (
    SELECT feed, (received_at - INTERVAL 7 HOUR)::DATE AS received_day,
        list_sort(list(epoch_us(received_at) // 1000 - epoch_ms(event_time))) AS lags,
        count(*) FILTER (received_at >= own_hour + INTERVAL 8 HOUR) AS after_hour_end
    FROM request_events WHERE hour IS NULL AND event_time IS NOT NULL GROUP BY ALL
)
