-- uses: site_current_upsert
WITH RECURSIVE owned AS (
    SELECT url, plugin, total, count(*) OVER (PARTITION BY plugin) / total AS support
    FROM (SELECT url, unnest(plugins) AS plugin, (SELECT count(*) FROM site_current_upsert) AS total FROM site_current_upsert)
    QUALIFY count(*) OVER (PARTITION BY plugin) >= 3
), subsets AS (
    SELECT url, [plugin] AS plugins, support AS chance, total FROM owned
    UNION ALL
    SELECT url, list_append(plugins, plugin), chance * support, subsets.total
    FROM subsets JOIN owned USING (url) WHERE len(plugins) < 4 AND plugin > plugins[-1]
)
SELECT plugins, count(*) AS installs, count(*) / max(total) AS support, count(*) / max(total) / max(chance) AS lift
FROM subsets WHERE len(plugins) > 1 GROUP BY plugins HAVING count(*) >= 3 AND count(*) * 100 >= max(total)
