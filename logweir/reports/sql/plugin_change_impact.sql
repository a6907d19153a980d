-- uses: plugin_changes, request_facts
WITH paired AS (
    SELECT change.*, is_server_error,
        epoch_ms(request.event_time) - epoch_ms(previous_time) BETWEEN -86400000 AND -1 AS is_before,
        epoch_ms(request.event_time) - epoch_ms(change.event_time) BETWEEN 0 AND 86399999 AS is_after
    FROM plugin_changes AS change JOIN request_facts AS request
        ON site = regexp_extract(lower(url), '^https?://([^/?#:]*)', 1)
), per_change AS (
    SELECT url, event_time, plugin, change_kind,
        count(*) FILTER (is_before) AS requests_before, count(*) FILTER (is_before AND is_server_error) AS errors_before,
        count(*) FILTER (is_after) AS requests_after, count(*) FILTER (is_after AND is_server_error) AS errors_after
    FROM paired GROUP BY ALL
)
SELECT plugin, change_kind, count(*) AS changes,
    count(*) FILTER (errors_after / requests_after > errors_before / requests_before) AS worsened,
    sum(requests_before)::BIGINT AS requests_before, sum(errors_before)::BIGINT AS errors_before,
    sum(requests_after)::BIGINT AS requests_after, sum(errors_after)::BIGINT AS errors_after
FROM per_change WHERE requests_before > 0 AND requests_after > 0 GROUP BY ALL
