-- uses: request_events
SELECT feed, event_time, year, month, day, hour FROM request_events WHERE in_own_folder
