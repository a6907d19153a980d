-- uses: access_logs_rebuild
SELECT job_id, 'job_id=' || job_id AS folder, count(*) AS row_count FROM access_logs_rebuild GROUP BY job_id
