-- uses: request_facts
SELECT job_id, product, hostname, count(*) AS requests, sum(bytes)::BIGINT AS total_bytes,
    count(DISTINCT client_ip) AS distinct_clients, count(*) FILTER (response_code BETWEEN 400 AND 499) AS client_errors,
    count(*) FILTER (is_server_error) AS server_errors
FROM request_facts GROUP BY ALL
