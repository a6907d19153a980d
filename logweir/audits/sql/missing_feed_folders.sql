-- uses: log_entries
WITH hours AS (
    SELECT range AS hour,
        unnest(['access_messages', 'cache_messages', 'apache_2gh_log', 'apache_4gh_log', 'iis6_log', 'iis7_log']) AS feed
    FROM range(TIMESTAMP '2014-11-18', TIMESTAMP '2014-12-02', INTERVAL 1 HOUR)
), needed AS (
    SELECT feed, strftime(hour, '%Y%m%d%H') AS job_id,
        strftime(hour - to_days(if(feed = 'iis6_log', 1, 0)), 'year=%Y/month=%-m/day=%-d')
            || if(feed LIKE '%log', strftime(hour, '/hour=%-H'), '') AS folder
    FROM hours
), present AS (
    SELECT feed, format('year={}/month={}/day={}/hour={}', year, month, day, hour) AS folder FROM log_entries
    UNION SELECT 'access_messages', format('year={}/month={}/day={}', year, month, day) FROM access_messages
    UNION SELECT 'cache_messages', format('year={}/month={}/day={}', year, month, day) FROM cache_messages
)
SELECT * FROM needed ANTI JOIN present USING (feed, folder)
