-- Every request of the six feeds, from any folder. `request` is the common record; the rest is its origin.
-- uses: message_records, timed_log_entries
WITH events AS (
    SELECT feed, year, month, day, message_id, received_at, element_index, raw_time, event_time,
        if(feed = 'access_messages', event ->> 'ua', NULL) AS spare_agent,
        {
            product: event ->> 'prnm',
            account_id: event ->> if(feed = 'access_messages', 'cid', 'xid'),
            hostname: event ->> 'fqdn',
            client_ip: event ->> 'uip',
            event_time: event_time,
            method: event ->> 'http_method',
            uri_request: event ->> 'dl',
            http_version: event ->> 'http_ver',
            response_code: try_cast(numbers[1] AS INT),
            response_size: try_cast(numbers[2] AS BIGINT),
            referrer: event ->> 'dr',
            user_agent: event ->> if(feed = 'access_messages', 'us', 'ua'),
            request_duration: try_cast(numbers[3] AS BIGINT),
            additional: event ->> 'residual'
        } AS request
    FROM message_records WHERE feed != 'site_messages' AND event IS NOT NULL
    UNION ALL BY NAME
    SELECT feed, year, month, day, hour, record_uniq, proc_time_us, request_time AS raw_time, event_time,
        CASE feed WHEN 'iis6_log' THEN '' WHEN 'iis7_log' THEN 'http://' || site_name ELSE 'http://' END
            || uri_stem || coalesce(uri_query, '') AS lenient_uri,
        {
            product: CASE feed WHEN 'apache_2gh_log' THEN '2gh-linux' WHEN 'apache_4gh_log' THEN '4gh-linux'
                WHEN 'iis6_log' THEN '2gh-windows' ELSE '4gh-windows' END,
            account_id: customer_id,
            hostname: server_name,
            client_ip: client_ip,
            event_time: event_time,
            method: method,
            uri_request: if(uri_query IS NULL, NULL, lenient_uri),
            http_version: http_version,
            response_code: status,
            response_size: bytes_sent,
            referrer: referrer,
            user_agent: user_agent,
            request_duration: NULL::BIGINT,
            additional: NULL::VARCHAR
        } AS request
    FROM timed_log_entries
)
SELECT *, date_trunc('hour', event_time - INTERVAL 7 HOUR) AS own_hour,
    if(hour IS NULL, 'day', 'hour') AS folder_grain,
    -- The first local hour whose load reads this folder.
    CASE WHEN coalesce(hour, 0) BETWEEN 0 AND 23
        THEN try(make_date(year, month, day)) + to_hours(coalesce(hour, 0) + if(feed = 'iis6_log', 24, 0)) END AS serves,
    coalesce(serves = date_trunc(folder_grain, own_hour), false) AS in_own_folder
FROM events
