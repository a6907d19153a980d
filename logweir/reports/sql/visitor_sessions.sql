-- uses: session_requests
SELECT site, client_ip, user_agent, min(event_time) AS session_start, max(event_time) AS session_end,
    count(*) AS requests, count(*) FILTER (is_page_view) AS page_views, sum(bytes)::BIGINT AS total_bytes,
    first(path ORDER BY event_time, path) FILTER (is_page_view) AS entry_path,
    last(path ORDER BY event_time, path) FILTER (is_page_view) AS exit_path
FROM session_requests GROUP BY site, client_ip, user_agent, session_number
