-- uses: log_entries
SELECT server_name, handler, len(times) AS requests, times[(len(times) * 50 + 99) // 100] AS p50_us,
    times[(len(times) * 95 + 99) // 100] AS p95_us, times[(len(times) * 99 + 99) // 100] AS p99_us, times[-1] AS max_us
FROM (
    SELECT server_name, handler, list_sort(list(proc_time_us)) AS times
    FROM log_entries WHERE proc_time_us >= 0 GROUP BY ALL
)
