-- uses: request_facts
WITH days AS (
    SELECT DISTINCT site, client_ip, log_day, min(log_day) OVER (PARTITION BY site, client_ip) AS cohort_day
    FROM request_facts WHERE is_page_view AND client_ip IS NOT NULL
), cohorts AS (
    SELECT cohort_day, (log_day - cohort_day)::INT AS days_later, count(*) AS visitors FROM days GROUP BY ALL
)
SELECT *, visitors / first(visitors) OVER (PARTITION BY cohort_day ORDER BY days_later) AS share FROM cohorts
