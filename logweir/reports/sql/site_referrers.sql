-- uses: request_facts
SELECT site, referrer_site, count(*) AS requests, count(*) FILTER (is_page_view) AS page_views,
    count(*) FILTER (is_asset AND response_code = 200) AS hotlinks,
    sum(if(is_asset AND response_code = 200, bytes, 0))::BIGINT AS hotlinked_bytes
FROM request_facts WHERE site != referrer_site GROUP BY ALL
