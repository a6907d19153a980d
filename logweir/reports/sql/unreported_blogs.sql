-- uses: request_facts, site_reports
SELECT site, count(*) OVER (PARTITION BY site) AS answered_logins, event_time AS last_seen, hostname, account_id
FROM request_facts
ANTI JOIN (SELECT regexp_extract(lower(url), '^https?://([^/?#:]*)', 1) AS site FROM site_reports) USING (site)
WHERE site IS NOT NULL AND response_code IN (200, 302) AND lower(path) LIKE '%/wp-login.php'
QUALIFY row_number() OVER (
    PARTITION BY site ORDER BY event_time DESC, hostname DESC NULLS LAST, account_id DESC NULLS LAST) = 1
