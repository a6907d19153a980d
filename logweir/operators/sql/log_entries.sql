-- The four server logs, unchanged, with the name of their feed.
SELECT 'apache_2gh_log' AS feed, * FROM apache_2gh_log
UNION ALL SELECT 'apache_4gh_log', * FROM apache_4gh_log
UNION ALL SELECT 'iis6_log', * FROM iis6_log
UNION ALL SELECT 'iis7_log', * FROM iis7_log
