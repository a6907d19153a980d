-- uses: site_current_upsert
SELECT url, hostname, version,
    CASE WHEN release IS NOT NULL THEN dense_rank() OVER (ORDER BY release DESC NULLS LAST) - 1 END AS releases_behind
FROM (
    SELECT *, CASE WHEN regexp_full_match(trim(version, ' '), '\d{1,9}(\.\d{1,9}){0,2}')
        THEN list_resize(string_split(trim(version, ' '), '.')::INT[], 3, 0) END AS release
    FROM site_current_upsert
)
QUALIFY releases_behind IS DISTINCT FROM 0
