-- uses: request_events
SELECT feed, event_time, year(filed)::INT AS own_year, month(filed)::INT AS own_month, day(filed)::INT AS own_day,
    hour(filed)::INT AS own_hour
FROM (SELECT *, own_hour - to_days(if(feed = 'iis6_log', 1, 0)) AS filed FROM request_events)
WHERE event_time IS NOT NULL
