-- uses: request_facts
SELECT account_id, log_day, count(*) AS requests, sum(bytes)::BIGINT AS total_bytes, count(DISTINCT product) AS products,
    (sum(sum(bytes)) OVER (PARTITION BY account_id, last_day(log_day) ORDER BY log_day))::BIGINT AS month_to_date_bytes
FROM request_facts WHERE account_id IS NOT NULL GROUP BY account_id, log_day
