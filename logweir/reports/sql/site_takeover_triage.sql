-- uses: login_attack_bursts, site_reports
WITH kept AS (
    SELECT url, nullif(regexp_extract(lower(url), '^https?://([^/?#:]*)', 1), '') AS site,
        {'at': event_time, 'users': number_users::BIGINT, 'plugins': coalesce(plugins, [])} AS report
    FROM site_reports WHERE url IS NOT NULL AND plugins_type IN ('ARRAY', 'OBJECT')
    QUALIFY row_number() OVER (PARTITION BY url, event_time ORDER BY message_id DESC) = 1
), spans AS (
    SELECT client_ip, site, min(event_time) AS first_attempt, max(event_time) AS last_attempt
    FROM request_facts WHERE is_login GROUP BY ALL
), framed AS (
    SELECT client_ip, site, url, redirects,
        arg_max(report, report['at']) FILTER (report['at'] < first_attempt) AS earlier,
        arg_min(report, report['at']) FILTER (report['at'] > last_attempt) AS later
    FROM login_attack_bursts JOIN spans USING (client_ip, site) JOIN kept USING (site) GROUP BY ALL
)
SELECT client_ip, site, url, redirects, earlier['at'] AS before_time, later['at'] AS after_time,
    later.users - earlier.users AS new_users,
    CASE WHEN before_time < after_time
        THEN list_filter(later.plugins, lambda name: NOT list_contains(earlier.plugins, name)) END AS added_plugins,
    (redirects > 0)::INT + coalesce(new_users > 0, false)::INT + coalesce(len(added_plugins) > 0, false)::INT
        AS warning_signs
FROM framed
