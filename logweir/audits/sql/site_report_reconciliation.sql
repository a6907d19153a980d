-- uses: message_records
WITH judged AS (
    SELECT *, coalesce(trunc((epoch_ms(event_time) - epoch_ms(try(make_date(year, month, day)) + INTERVAL 31 HOUR))
            / 3600000) BETWEEN 0 AND 23, false) AS in_window,
        if(json_type(event, '$.plugins') = 'ARRAY', json_array_length(event, '$.plugins'), 1) AS elements
    FROM message_records WHERE feed = 'site_messages'
)
SELECT year, month, day, count(*) AS messages, count(fault) AS rejected,
    count(*) FILTER (fault IS NULL AND NOT in_window) AS outside_window,
    count(*) FILTER (in_window AND elements = 0) AS empty_plugin_list,
    count(*) FILTER (in_window AND elements > 0) AS loaded, sum(if(in_window, elements, 0))::BIGINT AS stored_rows
FROM judged GROUP BY year, month, day
