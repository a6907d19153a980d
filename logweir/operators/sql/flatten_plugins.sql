-- uses: plugin_elements
SELECT message_id, event_time, url, element_index, len(plugins_map)::INT AS entries
FROM plugin_elements WHERE element_index IS NOT NULL
