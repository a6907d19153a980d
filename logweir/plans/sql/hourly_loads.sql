-- What the hourly load stores for every hour there is, with its truncated window.
-- uses: hour_candidates
SELECT request.*, job_id FROM hour_candidates WHERE folder_is_read
