-- uses: hour_candidates
SELECT feed, job_id, count(*) FILTER (load_hour = own_hour) AS own_rows,
    count(*) FILTER (load_hour > own_hour) AS early_rows,
    count(*) FILTER (load_hour > own_hour AND in_own_folder) AS doubled_rows
FROM hour_candidates WHERE folder_is_read GROUP BY ALL
