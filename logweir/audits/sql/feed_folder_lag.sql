-- uses: message_records, timed_log_entries
WITH records AS (
    SELECT feed, year, month, day, 0 AS hour, event_time FROM message_records
    UNION ALL SELECT feed, year, month, day, hour, event_time FROM timed_log_entries
), lags AS (
    SELECT feed, CASE WHEN hour BETWEEN 0 AND 23 THEN try(make_date(year, month, day)) END AS folder_date,
        (event_time - INTERVAL 7 HOUR)::DATE AS event_date, count(*) AS found
    FROM records WHERE event_time IS NOT NULL GROUP BY ALL
)
SELECT feed, folder_date, (feed IN ('iis6_log', 'site_messages'))::INT AS assumed_lag_days,
    (event_date - folder_date)::INT AS usual_lag_days,
    (sum(found) OVER (PARTITION BY feed, folder_date))::BIGINT AS records,
    found / sum(found) OVER (PARTITION BY feed, folder_date) AS usual_share
FROM lags QUALIFY row_number() OVER (PARTITION BY feed, folder_date ORDER BY found DESC, event_date) = 1
