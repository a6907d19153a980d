-- The sessions that the robot classifier scores, with their labels.
-- uses: visitor_sessions
SELECT site, client_ip, user_agent, session_start,
    coalesce(regexp_matches(lower(user_agent), 'bot|crawl|spider'), false) AS is_robot
FROM visitor_sessions WHERE session_start >= TIMESTAMP '2014-11-28 07:00:00'
