-- uses: request_events
WITH arrivals AS (
    SELECT feed, request.hostname, coalesce(date_trunc('hour', received_at), serves + INTERVAL 7 HOUR) AS arrival,
        date_diff('hour', arrival, date_trunc('hour', event_time)) AS lead_hours,
        lead_hours >= 2 OR lead_hours <= -365 * 24 AS wrong
    FROM request_events WHERE event_time IS NOT NULL
)
SELECT feed, hostname, count(*) AS requests, count(*) FILTER (wrong AND lead_hours > 0) AS ahead,
    count(*) FILTER (wrong AND lead_hours < 0) AS behind,
    max(lead_hours) FILTER (wrong AND lead_hours > 0) AS most_hours_ahead,
    min(arrival) FILTER (wrong) AS first_wrong, max(arrival) FILTER (wrong) AS last_wrong
FROM arrivals GROUP BY feed, hostname HAVING bool_or(wrong)
