-- uses: site_reports
WITH kept AS (
    SELECT (event_time - INTERVAL 7 HOUR)::DATE AS report_day, plugins FROM site_reports WHERE url IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY url, report_day ORDER BY event_time DESC, message_id DESC) = 1
)
SELECT report_day, plugin, count(*) AS installs, count(*) / max(reports) AS share
FROM (SELECT report_day, unnest(plugins) AS plugin FROM kept)
JOIN (SELECT report_day, count(*) AS reports FROM kept GROUP BY ALL) USING (report_day)
GROUP BY ALL
