-- uses: site_reports, request_facts
WITH reports AS (
    SELECT nullif(regexp_extract(lower(url), '^https?://([^/?#:]*)', 1), '') AS report_site, event_time AS reported_at,
        version, theme
    FROM site_reports QUALIFY row_number() OVER (PARTITION BY report_site, event_time ORDER BY message_id DESC) = 1
)
SELECT reported_at IS NOT NULL AS matched, version, theme, count(*) AS requests, count(DISTINCT site) AS sites,
    count(*) FILTER (is_server_error) AS server_errors
FROM request_facts ASOF LEFT JOIN reports ON site = report_site AND event_time >= reported_at
GROUP BY ALL
