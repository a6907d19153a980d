-- The reload orders with their times read.
WITH trimmed AS (
    SELECT request_id, list_transform([start_time, end_time], lambda t: regexp_replace(t, '^\s+|\s+$', '', 'g')) AS texts
    FROM reprocess_requests
), readings AS (
    SELECT request_id, list_transform(texts, lambda t: CASE
        WHEN regexp_full_match(t, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d( [+-]\d{4})?')
        THEN try_strptime(t[1:16], '%Y-%m-%d %H:%M')
            - to_minutes(if(len(t) = 16, -420, if(t[18] = '-', -1, 1) * (t[19:20]::INT * 60 + t[21:22]::INT)))
        END) AS times
    FROM trimmed
)
SELECT request_id, times[1] AS starts_at, times[2] AS ends_at FROM readings
