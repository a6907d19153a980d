-- One row per site report and element of its plugins. An empty array gives one row with a null element_index.
-- uses: site_reports
SELECT message_id, folder_date, unnest(if(elements = [], [NULL], range(len(elements))))::INT AS element_index,
    product, hostname, event_time, database_host, database_name, database_port, database_socket, database_version,
    last_post, number_comments, number_posts, number_users, options_table, unnest(elements) AS plugins_map,
    theme, url, version
FROM site_reports
