-- uses: hour_candidates
SELECT feed, event_time, job_id, load_hour = own_hour AS in_exact_window FROM hour_candidates
