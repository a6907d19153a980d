-- uses: plugin_elements
SELECT message_id, url, event_time, element_index, unnest(plugins_map, recursive := true) FROM plugin_elements
