-- uses: plugin_elements
SELECT message_id, element_index, plugins_map FROM plugin_elements WHERE element_index IS NOT NULL
