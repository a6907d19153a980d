-- One row per record of the three message feeds, readable or not, with its times and numbers read.
WITH messages AS (
    SELECT 'access_messages' AS feed, * FROM access_messages
    UNION ALL SELECT 'cache_messages', * FROM cache_messages
    UNION ALL SELECT 'site_messages', * FROM site_messages
), payloads AS (
    SELECT feed, message_id, make_timestamp(epoch_us(received_at)) AS received_at, year, month, day,
        CASE WHEN json_valid("json") THEN "json"::JSON END AS payload,
        coalesce(feed = 'access_messages' AND json_type(payload) = 'ARRAY', false) AS is_batch
    FROM messages
), items AS (
    SELECT * EXCLUDE (payload), unnest(payload -> '$[*]') AS item,
        unnest(range(json_array_length(payload)::BIGINT))::INT AS element_index
    FROM payloads WHERE is_batch
    UNION ALL
    SELECT * EXCLUDE (payload), payload, CASE WHEN feed = 'access_messages' AND json_type(payload) = 'OBJECT' THEN 0 END
    FROM payloads WHERE NOT is_batch
), texts AS (
    SELECT * EXCLUDE (item), CASE WHEN json_type(item) = 'OBJECT' THEN item END AS event,
        event ->> 'event_time_iso8601' AS raw_time,
        CASE feed WHEN 'site_messages' THEN ['num_comments', 'num_posts', 'num_users']
            ELSE ['res_code', 'res_size', 'duration'] END AS number_keys
    FROM items
), readings AS (
    SELECT *,
        list_transform([raw_time, event ->> 'last_post'], lambda t: CASE
            WHEN regexp_full_match(t, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:?\d\d)?')
            THEN try_strptime(t[1:19], '%Y-%m-%dT%H:%M:%S')
                + to_milliseconds(rpad(regexp_extract(t, '\.(\d{1,3})', 1), 3, '0')::INT)
                - to_minutes(CASE
                    WHEN t LIKE '%Z' THEN 0
                    WHEN regexp_matches(t[20:], '[+-]')
                    THEN if(contains(t[20:], '-'), -1, 1) * (regexp_extract(t[20:], '[+-](\d\d)', 1)::INT * 60 + t[-2:]::INT)
                    ELSE -420 END)
            END) AS times,
        list_transform(number_keys, lambda k: event ->> k) AS raw_numbers
    FROM texts
)
SELECT * EXCLUDE (times), times[1] AS event_time, times[2] AS last_post,
    list_transform(raw_numbers, lambda n: CASE
        WHEN regexp_full_match(n, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN trunc(try_cast(n AS DECIMAL(38, 18)))
        END) AS numbers,
    CASE WHEN event IS NULL THEN if(is_batch, 'bad_element', 'bad_payload')
        WHEN raw_time IS NULL THEN 'missing_time'
        WHEN times[1] IS NULL THEN 'bad_time' END AS fault
FROM readings
