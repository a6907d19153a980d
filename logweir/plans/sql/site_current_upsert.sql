-- uses: site_reports
SELECT * EXCLUDE (folder_date, plugins_type, elements), min(event_time) OVER (PARTITION BY url) AS first_seen
FROM site_reports WHERE url IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY url ORDER BY event_time DESC, message_id DESC) = 1
