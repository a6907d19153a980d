-- The requests of known visitors, each with the number of its session.
-- uses: request_facts
SELECT *, count(*) FILTER (pause > INTERVAL 30 MINUTE)
    OVER (PARTITION BY site, client_ip, user_agent ORDER BY event_time) AS session_number
FROM (
    SELECT *, event_time - lag(event_time) OVER (PARTITION BY site, client_ip, user_agent ORDER BY event_time) AS pause
    FROM request_facts WHERE site IS NOT NULL AND client_ip IS NOT NULL
)
