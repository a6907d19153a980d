-- uses: request_facts
SELECT site, path, (row_number() OVER (PARTITION BY site ORDER BY count(*) DESC, path))::INT AS place, count(*) AS views,
    count(DISTINCT client_ip) AS visitors, count(*) / sum(count(*)) OVER (PARTITION BY site) AS share
FROM request_facts WHERE is_page_view GROUP BY site, path QUALIFY place <= 10
