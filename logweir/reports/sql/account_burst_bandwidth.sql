-- uses: request_facts
SELECT account_id, log_day, count(*)::INT AS active_slots, max(volume) AS peak_bytes,
    first(slot ORDER BY volume DESC, slot) AS peak_start, coalesce(list(volume ORDER BY volume DESC)[15], 0) AS p95_bytes
FROM (
    SELECT account_id, log_day, time_bucket(INTERVAL 5 MINUTE, event_time) AS slot, sum(bytes)::BIGINT AS volume
    FROM request_facts WHERE account_id IS NOT NULL AND bytes > 0 GROUP BY ALL
)
GROUP BY account_id, log_day
