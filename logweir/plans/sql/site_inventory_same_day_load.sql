-- uses: plugin_elements
SELECT * EXCLUDE (message_id, folder_date, element_index), '20141130' AS job_id
FROM plugin_elements
WHERE folder_date = DATE '2014-11-30'
    AND event_time >= TIMESTAMP '2014-12-01 06:00:00' AND event_time < TIMESTAMP '2014-12-02 06:00:00'
