-- Server log entries with their time read.
-- uses: log_entries
SELECT *, CASE WHEN regexp_full_match(request_time, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
    THEN try_strptime(request_time, '%Y-%m-%d %H:%M:%S') + INTERVAL 7 HOUR END AS event_time
FROM log_entries
