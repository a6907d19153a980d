-- uses: site_reports
WITH kept AS (
    SELECT * FROM site_reports WHERE url IS NOT NULL AND number_comments >= 0
    QUALIFY row_number() OVER (PARTITION BY url, event_time ORDER BY message_id DESC) = 1
), compared AS (
    SELECT url, event_time, lag(event_time) OVER in_order AS previous_time,
        number_comments::BIGINT - lag(number_comments) OVER in_order AS new_comments,
        number_posts::BIGINT - lag(number_posts) OVER in_order AS new_posts
    FROM kept WINDOW in_order AS (PARTITION BY url ORDER BY event_time)
)
SELECT *, new_comments / ((epoch_ms(event_time) - epoch_ms(previous_time)) / 86400000) AS comments_per_day
FROM compared WHERE new_comments >= 100
