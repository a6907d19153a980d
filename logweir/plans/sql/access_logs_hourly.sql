-- uses: access_logs_rebuild
SELECT * FROM access_logs_rebuild WHERE job_id = '2014112013'
