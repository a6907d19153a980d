-- uses: timed_log_entries
WITH steps AS (
    SELECT server_name, unnest([event_time, event_time + to_microseconds(proc_time_us)]) AS instant,
        unnest([1, -1]) AS step
    FROM timed_log_entries WHERE server_name IS NOT NULL AND event_time IS NOT NULL AND proc_time_us > 0
), levels AS (
    SELECT *, sum(step) OVER in_order AS level, epoch_us(lead(instant) OVER in_order) - epoch_us(instant) AS lasts_us
    FROM steps WINDOW in_order AS (PARTITION BY server_name ORDER BY instant)
)
SELECT server_name, count(*) // 2 AS requests, max(level)::BIGINT AS peak_requests,
    first(instant ORDER BY level DESC, instant) AS peak_time, (sum(lasts_us) FILTER (level > 0))::BIGINT AS busy_us
FROM levels GROUP BY server_name
