-- uses: request_facts
WITH hours AS (
    SELECT account_id, job_id, hour, count(*) AS requests, count(DISTINCT client_ip) AS distinct_clients
    FROM request_facts WHERE account_id IS NOT NULL GROUP BY ALL
), compared AS (
    SELECT *, coalesce(sum(requests) OVER (PARTITION BY account_id ORDER BY hour
        RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND INTERVAL 1 HOUR PRECEDING), 0)::BIGINT AS prior_requests
    FROM hours
)
SELECT account_id, job_id, requests, prior_requests, distinct_clients
FROM compared
WHERE requests >= 20 AND 24 * requests > 10 * prior_requests
    AND hour >= (SELECT min(hour) FROM request_facts) + INTERVAL 24 HOUR
