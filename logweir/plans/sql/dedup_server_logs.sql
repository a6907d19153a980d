-- uses: log_entries
WITH merged AS (
    SELECT * EXCLUDE (year, month, day, hour), min([year, month, day, hour]) AS folder, count(*) AS copies
    FROM log_entries WHERE record_uniq IS NOT NULL GROUP BY ALL
)
SELECT * EXCLUDE (folder, copies), folder[1] AS year, folder[2] AS month, folder[3] AS day, folder[4] AS hour, copies
FROM merged
UNION ALL
SELECT *, 1 FROM log_entries WHERE record_uniq IS NULL
