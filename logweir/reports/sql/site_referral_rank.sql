-- uses: site_referrers
WITH RECURSIVE edges AS (
    SELECT referrer_site AS source, site AS target, page_views / sum(page_views) OVER (PARTITION BY referrer_site) AS part
    FROM site_referrers WHERE page_views > 0
), nodes AS (
    SELECT site, count(*) OVER () AS n, site NOT IN (SELECT source FROM edges) AS dangling
    FROM (SELECT source AS site FROM edges UNION SELECT target FROM edges)
), scores AS (
    SELECT 0 AS step, site, dangling, 1 / n AS score FROM nodes
    UNION ALL
    SELECT step + 1, site, scores.dangling,
        0.15 / n + 0.85 * (coalesce(inflow, 0) + sum(if(scores.dangling, score, 0)) OVER () / n)
    FROM scores JOIN nodes USING (site)
    LEFT JOIN (
        SELECT target AS site, sum(score * part) AS inflow FROM scores JOIN edges ON source = site GROUP BY target
    ) USING (site)
    WHERE step < 20
)
SELECT site, score, (SELECT count(*) FROM edges WHERE target = site) AS referring_sites FROM scores WHERE step = 20
