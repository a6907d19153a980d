-- uses: site_current_upsert, request_facts
WITH idle AS (
    SELECT url, nullif(regexp_extract(lower(url), '^https?://([^/?#:]*)', 1), '') AS site,
        (epoch_ms(event_time) - epoch_ms(last_post)) // 86400000 AS idle_days
    FROM site_current_upsert WHERE last_post IS NULL OR last_post <= event_time - INTERVAL 180 DAY
)
SELECT url, site, idle_days, count(event_time) AS page_views, max(event_time) AS last_view
FROM idle LEFT JOIN (SELECT site, event_time FROM request_facts WHERE is_page_view) USING (site) GROUP BY ALL
