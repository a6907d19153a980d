-- uses: log_entries
SELECT * FROM log_entries
