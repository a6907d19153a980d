-- uses: normalize_site_reports
SELECT * FROM normalize_site_reports
WHERE trunc((epoch_ms(event_time) - epoch_ms(strptime(job_id, '%Y%m%d') + INTERVAL 7 HOUR)) / 3600000) BETWEEN 0 AND 23
