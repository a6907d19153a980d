-- Each timed request with every hour from which it is 0 to 59 whole minutes away, cut toward zero.
-- uses: request_events
SELECT *, strftime(load_hour, '%Y%m%d%H') AS job_id,
    coalesce(serves = date_trunc(folder_grain, load_hour), false) AS folder_is_read
FROM (SELECT *, unnest([own_hour, own_hour + INTERVAL 1 HOUR]) AS load_hour FROM request_events)
WHERE trunc((epoch_ms(event_time) - epoch_ms(load_hour + INTERVAL 7 HOUR)) / 60000) BETWEEN 0 AND 59
