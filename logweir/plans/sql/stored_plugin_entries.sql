-- uses: site_inventory_every_day
SELECT job_id, url, event_time, unnest(plugins_map, recursive := true) FROM site_inventory_every_day
