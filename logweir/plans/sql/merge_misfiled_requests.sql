-- uses: request_events
SELECT strftime(own_hour, '%Y%m%d%H') AS job_id, count(*) FILTER (in_own_folder) AS rows_before,
    count(*) FILTER (NOT in_own_folder) AS rows_added, count(*) AS rows_after
FROM request_events
WHERE date_diff('hour', date_trunc(folder_grain, own_hour), serves) BETWEEN 0 AND 48
GROUP BY ALL
