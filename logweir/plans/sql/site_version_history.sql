-- uses: site_reports
WITH kept AS (
    SELECT url, event_time, version, theme, database_host FROM site_reports WHERE url IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY url, event_time ORDER BY message_id DESC) = 1
), islands AS (
    SELECT *, row_number() OVER (PARTITION BY url ORDER BY event_time)
        - row_number() OVER (PARTITION BY url, version, theme, database_host ORDER BY event_time) AS island
    FROM kept
)
SELECT url, min(event_time) AS valid_from,
    lead(min(event_time)) OVER (PARTITION BY url ORDER BY min(event_time)) AS valid_to,
    version, theme, database_host, count(*) AS reports
FROM islands GROUP BY url, version, theme, database_host, island
