-- uses: access_logs_rebuild
SELECT column_name,
    CASE WHEN column_name = 'event_time' THEN 'timestamp' WHEN column_name = 'response_code' THEN 'int'
        WHEN column_name IN ('response_size', 'request_duration') THEN 'bigint' ELSE 'string' END AS data_type,
    column_name = 'job_id' AS is_partition, true AS has_comment, filled
FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM access_logs_rebuild) ON COLUMNS(*) INTO NAME column_name VALUE filled)
