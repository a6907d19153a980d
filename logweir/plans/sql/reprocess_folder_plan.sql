-- uses: reload_orders
WITH ranges AS (
    SELECT request_id, range(date_trunc('hour', starts_at), ends_at, INTERVAL 1 HOUR) AS hours FROM reload_orders
), planned AS (
    SELECT request_id, CASE WHEN hours IS NULL THEN 'invalid' WHEN hours = [] THEN 'empty' ELSE 'planned' END AS status,
        unnest(if(len(hours) > 0, hours, [NULL])) - INTERVAL 7 HOUR AS hour
    FROM ranges
)
SELECT request_id, strftime(hour, '%Y%m%d%H') AS job_id, status,
    strftime(hour, 'year=%Y/month=%-m/day=%-d') AS day_folder,
    strftime(hour, 'year=%Y/month=%-m/day=%-d/hour=%-H') AS hour_folder,
    strftime(hour - INTERVAL 1 DAY, 'year=%Y/month=%-m/day=%-d/hour=%-H') AS lagged_folder
FROM planned
