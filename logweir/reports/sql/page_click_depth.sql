-- uses: request_facts
WITH RECURSIVE links AS (
    SELECT DISTINCT site, referrer_path AS source, path FROM request_facts WHERE is_page_view AND referrer_site = site
), reached (site, path, depth) USING KEY (site, path) AS (
    SELECT DISTINCT site, '/', 0 FROM request_facts WHERE is_page_view
    UNION
    SELECT DISTINCT links.site, links.path, reached.depth + 1
    FROM reached JOIN links ON links.site = reached.site AND links.source = reached.path
    ANTI JOIN recurring.reached AS seen ON seen.site = links.site AND seen.path = links.path
)
SELECT site, path, depth, count(*) AS views
FROM request_facts LEFT JOIN reached USING (site, path) WHERE is_page_view GROUP BY ALL
