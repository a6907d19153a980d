-- Every readable site report, with its plugins as a list of elements, each a sorted list of entries or null.
-- uses: message_records
WITH reports AS (
    SELECT message_id, event ->> 'prnm' AS product, event ->> 'fqdn' AS hostname, event_time,
        event ->> 'db_host' AS database_host, event ->> 'db_name' AS database_name,
        event ->> 'db_port' AS database_port, event ->> 'db_socket' AS database_socket,
        event ->> 'db_version' AS database_version, last_post,
        try_cast(numbers[1] AS INT) AS number_comments, try_cast(numbers[2] AS INT) AS number_posts,
        try_cast(numbers[3] AS INT) AS number_users, event ->> 'options_table' AS options_table,
        event ->> 'theme' AS theme, event ->> 'url' AS url, event ->> 'version' AS version,
        try(make_date(year, month, day)) AS folder_date, json_type(event, '$.plugins') AS plugins_type,
        list_transform(
            if(json_type(event, '$.plugins') = 'ARRAY', event -> '$.plugins[*]', [event -> 'plugins']),
            lambda element: CASE WHEN json_type(element) = 'OBJECT' THEN list_sort(list_transform(
                list_zip(json_keys(element), element -> '$.*'),
                lambda member: {
                    plugin_key: member[1],
                    pnum: if(json_type(member[2]) IN ('VARCHAR', 'BIGINT', 'UBIGINT'), member[1], member[2] ->> 'pnum'),
                    pname: member[2] ->> if(json_type(member[2]) IN ('VARCHAR', 'BIGINT', 'UBIGINT'), '$', '$.pname')
                })) END) AS elements
    FROM message_records WHERE feed = 'site_messages' AND fault IS NULL
)
SELECT *, list_sort(list_distinct(list_transform(flatten(elements), lambda entry: entry.pname))) AS plugins
FROM reports
