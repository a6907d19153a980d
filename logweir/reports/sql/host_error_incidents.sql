-- uses: request_facts
WITH bad_hours AS (
    SELECT hostname, hour, hour - to_hours(row_number() OVER (PARTITION BY hostname ORDER BY hour)) AS incident
    FROM request_facts GROUP BY hostname, hour
    HAVING count(*) FILTER (is_server_error) >= greatest(3, count(*) / 2)
)
SELECT hostname, min(hour) AS incident_start, max(hour) + INTERVAL 1 HOUR AS incident_end, count(*) AS requests,
    count(*) FILTER (is_server_error) AS errors, count(DISTINCT account_id) FILTER (is_server_error) AS accounts_hit
FROM request_facts JOIN bad_hours USING (hostname, hour) GROUP BY hostname, incident
