-- uses: plugin_elements
SELECT * EXCLUDE (message_id, folder_date, element_index), strftime(folder_date + 1, '%Y%m%d') AS job_id
FROM plugin_elements WHERE element_index IS NOT NULL
