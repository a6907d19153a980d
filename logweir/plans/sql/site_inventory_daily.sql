-- uses: plugin_elements
SELECT * EXCLUDE (message_id, folder_date, element_index), '20141120' AS job_id
FROM plugin_elements
WHERE folder_date IN (DATE '2014-11-19', DATE '2014-11-20') AND element_index IS NOT NULL
    AND (event_time - INTERVAL 7 HOUR)::DATE = DATE '2014-11-20'
