-- uses: request_events
SELECT feed, strftime(own_hour, '%Y%m%d%H') AS job_id,
    date_diff('hour', date_trunc(folder_grain, own_hour), serves) AS hours_late,
    count(*) AS requests, count(DISTINCT request.account_id) AS accounts
FROM request_events WHERE event_time IS NOT NULL AND NOT in_own_folder GROUP BY ALL
