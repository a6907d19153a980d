-- uses: reload_orders, reprocess_folder_plan, access_logs_rebuild
SELECT request_id, starts_at, ends_at, count(event_time) AS requests
FROM reload_orders JOIN reprocess_folder_plan USING (request_id) LEFT JOIN access_logs_rebuild USING (job_id)
GROUP BY ALL
