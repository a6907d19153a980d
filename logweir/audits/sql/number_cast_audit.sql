-- uses: message_records
SELECT feed, json_key,
    CASE WHEN raw IS NULL THEN 'missing'
        WHEN NOT regexp_full_match(raw, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN 'junk'
        WHEN if(json_key IN ('res_size', 'duration'), try_cast(whole AS BIGINT), try_cast(whole AS INT)) IS NULL
        THEN 'overflow'
        WHEN whole != try_cast(raw AS DECIMAL(38, 18)) THEN 'cut' ELSE 'kept' END AS outcome,
    count(*) AS occurrences
FROM (
    SELECT feed, unnest(number_keys) AS json_key, unnest(raw_numbers) AS raw, unnest(numbers)::DECIMAL(38, 18) AS whole
    FROM message_records WHERE if(feed = 'site_messages', fault IS NULL, event IS NOT NULL)
)
GROUP BY ALL
