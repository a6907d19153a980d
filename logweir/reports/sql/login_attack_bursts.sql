-- uses: request_facts
SELECT client_ip, site, count(*) AS attempts, max(burst) AS peak_burst,
    min(event_time) FILTER (burst >= 5) AS first_alert, count(*) FILTER (response_code = 302) AS redirects
FROM (
    SELECT *, count(*) OVER (PARTITION BY client_ip, site ORDER BY epoch_ms(event_time) RANGE 299999 PRECEDING) AS burst
    FROM request_facts WHERE is_login
)
GROUP BY client_ip, site HAVING max(burst) >= 5
