-- uses: message_records, timed_log_entries
SELECT feed, message_id, element_index, NULL::VARCHAR AS record_uniq, fault AS reason, raw_time
FROM message_records WHERE fault IS NOT NULL
UNION ALL
SELECT feed, NULL, NULL, record_uniq, if(request_time IS NULL, 'missing_time', 'bad_time'), request_time
FROM timed_log_entries WHERE event_time IS NULL
