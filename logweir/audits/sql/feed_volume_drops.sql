-- uses: request_events, log_entries
WITH days AS (
    SELECT try(make_date(year, month, day)) + if(feed = 'iis6_log', 1, 0) AS served FROM log_entries
    WHERE hour BETWEEN 0 AND 23
    UNION SELECT try(make_date(year, month, day)) FROM access_messages
    UNION SELECT try(make_date(year, month, day)) FROM cache_messages
), grid AS (
    SELECT served + to_hours(range) AS own_hour,
        unnest(['access_messages', 'cache_messages', 'apache_2gh_log', 'apache_4gh_log', 'iis6_log', 'iis7_log']) AS feed
    FROM days, range(24) WHERE year(served) BETWEEN 1 AND 9999
), counts AS (
    SELECT feed, own_hour, count(*) FILTER (in_own_folder) AS requests
    FROM grid LEFT JOIN request_events USING (feed, own_hour) GROUP BY feed, own_hour
)
SELECT feed, strftime(own_hour, '%Y%m%d%H') AS job_id, requests,
    median(requests) OVER (PARTITION BY feed, hour(own_hour)) AS usual_requests,
    usual_requests >= 10 AND requests * 4 < usual_requests AS is_drop
FROM counts
