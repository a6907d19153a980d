-- uses: normalize_cache_json
SELECT site, (event_time - INTERVAL 7 HOUR)::DATE AS log_day, count(*) AS requests,
    count(*) FILTER (token = 'cache=hit') AS hits, count(*) FILTER (token = 'cache=miss') AS misses,
    hits / nullif(hits + misses, 0) AS hit_ratio,
    sum(if(token = 'cache=hit' AND response_size > 0, response_size, 0))::BIGINT AS hit_bytes
FROM (
    SELECT *, regexp_extract(lower(uri_request), '^https?://([^/?#:]*)', 1) AS site,
        list_filter(string_split(lower(additional), ' '), lambda t: t LIKE 'cache=%')[1] AS token
    FROM normalize_cache_json
)
WHERE event_time IS NOT NULL AND site != '' GROUP BY site, log_day
