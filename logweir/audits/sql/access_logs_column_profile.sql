-- uses: access_logs_rebuild
SELECT product, column_name, count(*) AS row_count, count(*) - count(value) AS null_count,
    count(*) FILTER (trim(value, ' ') IN ('', '-')) AS blank_count, count(DISTINCT value) AS distinct_count
FROM (SELECT COLUMNS(* EXCLUDE job_id)::VARCHAR FROM access_logs_rebuild)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE product)))
GROUP BY ALL
