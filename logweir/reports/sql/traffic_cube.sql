-- uses: request_facts
SELECT grouping(log_day, product, status_class)::INT AS rolled_up, log_day, product, status_class, count(*) AS requests,
    sum(bytes)::BIGINT AS total_bytes, count(DISTINCT account_id) AS accounts
FROM (SELECT *, if(response_code BETWEEN 100 AND 599, response_code // 100, NULL) AS status_class FROM request_facts)
GROUP BY CUBE (log_day, product, status_class) HAVING count(*) > 0
