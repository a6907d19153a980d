-- uses: access_logs_rebuild
SELECT * REPLACE (CASE WHEN job_id >= '2014112500' THEN client_ip
    WHEN regexp_full_match(client_ip, '(\d{1,3}\.){3}\d{1,3}') THEN regexp_replace(client_ip, '\d+$', '0') END AS client_ip)
FROM access_logs_rebuild WHERE job_id >= '2014112000'
