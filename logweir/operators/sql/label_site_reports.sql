-- uses: site_reports
SELECT * EXCLUDE (message_id, folder_date, plugins_type, elements, plugins),
    CASE WHEN plugins_type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number' WHEN plugins_type = 'VARCHAR' THEN 'string'
        ELSE lower(plugins_type) END AS plugins_type,
    strftime(folder_date + 1, '%Y%m%d') AS job_id
FROM site_reports
