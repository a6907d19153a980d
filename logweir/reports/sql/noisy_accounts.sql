-- uses: timed_log_entries
WITH usage AS (
    SELECT server_name, (event_time - INTERVAL 7 HOUR)::DATE AS log_day, customer_id, count(*) AS requests,
        sum(proc_time_us)::BIGINT AS used_us
    FROM timed_log_entries WHERE server_name IS NOT NULL AND event_time IS NOT NULL AND proc_time_us > 0 GROUP BY ALL
)
SELECT server_name, log_day, customer_id,
    (row_number() OVER (PARTITION BY server_name, log_day
        ORDER BY customer_id IS NULL, used_us DESC, customer_id))::INT AS place,
    requests, used_us, used_us / sum(used_us) OVER (PARTITION BY server_name, log_day) AS share
FROM usage QUALIFY place <= 3 AND customer_id IS NOT NULL
