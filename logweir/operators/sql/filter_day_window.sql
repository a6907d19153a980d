-- Midnight at -07:00 on the day after a folder's date is 31 hours after that date begins in UTC.
-- uses: site_reports
SELECT message_id, event_time, strftime(folder_date + 1, '%Y%m%d') AS job_id,
    event_time >= folder_date + INTERVAL 31 HOUR AS in_exact_window
FROM site_reports
WHERE event_time > folder_date + INTERVAL 30 HOUR AND event_time < folder_date + INTERVAL 55 HOUR
