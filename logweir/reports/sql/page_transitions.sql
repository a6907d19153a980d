-- uses: session_requests
SELECT site, from_path, to_path, count(*) AS moves, count(*) / sum(count(*)) OVER (PARTITION BY site, from_path) AS share
FROM (
    SELECT site, path AS from_path,
        lead(path) OVER (PARTITION BY site, client_ip, user_agent, session_number ORDER BY event_time, path) AS to_path
    FROM session_requests WHERE is_page_view
)
GROUP BY site, from_path, to_path
