-- uses: request_facts
SELECT hostname, hour + INTERVAL 1 HOUR AS silent_from,
    date_diff('hour', hour, coalesce(next_hour - INTERVAL 1 HOUR, latest_hour)) AS silent_hours,
    last_request, next_hour IS NOT NULL AS recovered
FROM (
    SELECT hostname, hour, max(event_time) AS last_request, max(hour) OVER () AS latest_hour,
        lead(hour) OVER (PARTITION BY hostname ORDER BY hour) AS next_hour
    FROM request_facts GROUP BY hostname, hour
)
WHERE hostname IS NOT NULL AND silent_hours >= 3
