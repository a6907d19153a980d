-- uses: log_entries, message_records, request_events
WITH inputs AS (
    SELECT feed, year, month, day, count(*) AS input_rows FROM (
        SELECT feed, year, month, day FROM log_entries
        UNION ALL SELECT 'access_messages', year, month, day FROM access_messages
        UNION ALL SELECT 'cache_messages', year, month, day FROM cache_messages
    ) GROUP BY ALL
), outcomes AS (
    SELECT feed, year, month, day,
        CASE WHEN event_time IS NULL THEN 'rejected' WHEN in_own_folder THEN 'loaded' ELSE 'misfiled' END AS outcome
    FROM request_events
    UNION ALL
    SELECT feed, year, month, day, 'rejected' FROM message_records WHERE event IS NULL
)
SELECT feed, year, month, day, input_rows, count(outcome) AS records,
    count(*) FILTER (outcome = 'rejected') AS rejected, count(*) FILTER (outcome = 'misfiled') AS misfiled,
    count(*) FILTER (outcome = 'loaded') AS loaded
FROM inputs LEFT JOIN outcomes USING (feed, year, month, day) GROUP BY ALL
