-- The rebuilt requests with the terms that the reports use.
-- uses: access_logs_rebuild
WITH split AS (
    SELECT *,
        list_transform([uri_request, referrer], lambda url: CASE WHEN lower(url[1:8]) SIMILAR TO '(?s)https?://.*'
            THEN nullif(lower(regexp_split_to_array(url[instr(url, '//') + 2:], '[/?#:]')[1]), '') END) AS sites,
        list_transform([uri_request, referrer],
            lambda url: string_split(regexp_replace(url, '^[hH][tT][tT][pP][sS]?://[^/?#]*', ''), '#')[1]) AS rests,
        list_transform(rests, lambda rest: if(rest = '' OR rest[1] = '?', '/', string_split(rest, '?')[1])) AS paths
    FROM access_logs_rebuild
)
SELECT * EXCLUDE (sites, rests, paths), sites[1] AS site, paths[1] AS path, sites[2] AS referrer_site,
    paths[2] AS referrer_path, if(contains(rests[1], '?'), rests[1][instr(rests[1], '?') + 1:], NULL) AS query_string,
    regexp_matches(lower(paths[1]), '\.(css|js|png|jpg|gif|ico|woff)$') AS is_asset,
    coalesce(method = 'GET' AND response_code = 200 AND site IS NOT NULL AND NOT is_asset, false) AS is_page_view,
    method = 'POST' AND lower(path) LIKE '%/wp-login.php' AND site IS NOT NULL AND client_ip IS NOT NULL AS is_login,
    response_code BETWEEN 500 AND 599 AS is_server_error, if(response_size > 0, response_size, 0) AS bytes,
    (event_time - INTERVAL 7 HOUR)::DATE AS log_day, date_trunc('hour', event_time) AS hour
FROM split
