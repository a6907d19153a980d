-- uses: site_current_upsert
SELECT if(lower(database_host) = 'localhost', lower(hostname), lower(database_host)) AS database_server,
    count(*) AS installs, count(DISTINCT database_name) AS database_count, count(DISTINCT hostname) AS web_hosts,
    sum(if(number_posts > 0, number_posts, 0))::BIGINT AS total_posts,
    sum(if(number_comments > 0, number_comments, 0))::BIGINT AS total_comments,
    list_sort(list_distinct(list(database_version))) AS versions
FROM site_current_upsert GROUP BY database_server
