-- uses: site_reports
SELECT * EXCLUDE (folder_date, plugins_type, elements, plugins) FROM site_reports
