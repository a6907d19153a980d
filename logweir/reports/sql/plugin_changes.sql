-- uses: site_reports
WITH kept AS (
    SELECT url, event_time, plugins FROM site_reports WHERE url IS NOT NULL AND plugins_type IN ('ARRAY', 'OBJECT')
    QUALIFY row_number() OVER (PARTITION BY url, event_time ORDER BY message_id DESC) = 1
), compared AS (
    SELECT *, lag(plugins) OVER in_order AS earlier, lag(event_time) OVER in_order AS previous_time
    FROM kept WINDOW in_order AS (PARTITION BY url ORDER BY event_time)
)
SELECT url, event_time, plugin, if(list_contains(plugins, plugin), 'added', 'removed') AS change_kind, previous_time
FROM (SELECT *, unnest(list_distinct(plugins || earlier)) AS plugin FROM compared WHERE previous_time IS NOT NULL)
WHERE list_contains(plugins, plugin) != list_contains(earlier, plugin)
