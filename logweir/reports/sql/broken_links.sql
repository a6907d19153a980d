-- uses: request_facts
WITH broken AS (
    SELECT site, path, count(*) AS hits, count(*) FILTER (referrer_site = site) AS internal_hits,
        count(DISTINCT (referrer_site, referrer_path)) AS linking_pages, max(event_time) AS last_hit
    FROM request_facts WHERE response_code = 404 AND site IS NOT NULL AND referrer_site IS NOT NULL GROUP BY site, path
), served AS (
    SELECT site, path, max(event_time) AS last_served FROM request_facts WHERE response_code = 200 GROUP BY ALL
)
SELECT * FROM broken LEFT JOIN served USING (site, path)
