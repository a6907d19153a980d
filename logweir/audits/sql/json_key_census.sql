-- uses: message_records
WITH events AS (
    SELECT feed, received_at, event, count(*) OVER (PARTITION BY feed) AS events
    FROM message_records WHERE event IS NOT NULL
), members AS (
    SELECT feed, received_at, events, unnest(json_keys(event)) AS json_key, unnest(json_type(event, '$.*')) AS kind
    FROM events
)
SELECT feed, json_key,
    CASE WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number' WHEN kind = 'VARCHAR' THEN 'string'
        ELSE lower(kind) END AS value_type,
    count(*) AS occurrences, count(*) / max(events) AS share,
    min(received_at) AS first_received, max(received_at) AS last_received,
    json_key IN ('event_time_iso8601', 'prnm', 'fqdn') OR CASE feed
        WHEN 'site_messages' THEN json_key IN ('db_host', 'db_name', 'db_port', 'db_socket', 'db_version', 'last_post',
            'num_comments', 'num_posts', 'num_users', 'options_table', 'plugins', 'theme', 'url', 'version')
        ELSE json_key IN ('uip', 'http_method', 'dl', 'http_ver', 'res_code', 'res_size', 'dr', 'duration', 'residual')
            OR list_contains(if(feed = 'access_messages', ['cid', 'us'], ['xid', 'ua']), json_key)
        END AS mapped
FROM members GROUP BY ALL
