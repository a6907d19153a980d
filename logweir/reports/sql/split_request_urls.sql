-- uses: request_facts
SELECT uri_request, site, path, query_string, is_asset, count(*) AS requests,
    count(*) FILTER (is_page_view) AS page_views
FROM request_facts WHERE uri_request IS NOT NULL GROUP BY ALL
