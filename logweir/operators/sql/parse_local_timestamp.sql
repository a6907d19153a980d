-- uses: timed_log_entries
SELECT feed, request_time AS raw_time, event_time FROM timed_log_entries
