-- uses: request_facts
SELECT client_ip, log_day, count(*) AS requests, count(*) FILTER (missed) AS misses,
    count(DISTINCT site) FILTER (missed) AS sites_probed, count(DISTINCT path) FILTER (missed) AS paths_probed,
    first(path ORDER BY path_misses DESC, path) AS top_path
FROM (
    SELECT *, response_code = 404 AS missed,
        count(*) FILTER (response_code = 404) OVER (PARTITION BY client_ip, log_day, path) AS path_misses
    FROM request_facts WHERE client_ip IS NOT NULL AND site IS NOT NULL
)
GROUP BY client_ip, log_day HAVING 2 * misses >= requests AND sites_probed >= 3
