-- uses: request_facts
SELECT account_id, count(*) AS requests, sum(bytes)::BIGINT AS total_bytes,
    count(DISTINCT client_ip) AS distinct_clients, count(*) FILTER (method = 'POST') AS posts
FROM request_facts WHERE account_id IS NOT NULL GROUP BY account_id
