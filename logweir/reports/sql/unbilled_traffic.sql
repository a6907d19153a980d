-- uses: request_facts
WITH owners AS (
    SELECT site, account_id AS likely_account, count(*) / sum(count(*)) OVER (PARTITION BY site) AS likely_share
    FROM request_facts WHERE account_id IS NOT NULL GROUP BY site, account_id
    QUALIFY row_number() OVER (PARTITION BY site ORDER BY count(*) DESC, account_id) = 1
), unbilled AS (
    SELECT site, count(*) AS unbilled_requests, sum(bytes)::BIGINT AS unbilled_bytes
    FROM request_facts WHERE account_id IS NULL GROUP BY site
)
SELECT * FROM unbilled LEFT JOIN owners USING (site)
