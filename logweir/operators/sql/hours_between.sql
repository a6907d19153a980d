-- uses: site_reports
SELECT message_id, trunc((epoch_ms(event_time) - epoch_ms(last_post)) / 3600000)::BIGINT AS hours_since_post
FROM site_reports
