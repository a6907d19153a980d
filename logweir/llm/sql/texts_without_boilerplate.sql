WITH lines AS (
    SELECT *, regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS bare
    FROM (SELECT doc_id, source, unnest(string_split(text, chr(10))) AS line,
              generate_subscripts(string_split(text, chr(10)), 1) AS number FROM documents)
), contents AS (
    SELECT doc_id, md5(string_agg(bare, chr(10) ORDER BY number)) AS content FROM lines WHERE bare != '' GROUP BY doc_id
), judged AS (
    SELECT *, bare != '' AND count(DISTINCT source) OVER (PARTITION BY bare) >= 4
        AND count(DISTINCT CASE WHEN source IS NOT NULL THEN content END) OVER (PARTITION BY bare) >= 4 AS widespread
    FROM lines LEFT JOIN contents USING (doc_id)
)
SELECT doc_id, count(line) AS n_lines, count(*) FILTER (widespread) AS n_removed_lines,
    CASE WHEN count(line) > 0
        THEN coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (NOT widespread), '') END AS text
FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id
