-- Every record of the log once.
SELECT DISTINCT * FROM @log_rows
