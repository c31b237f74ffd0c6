-- Every record of the log once, parsed.
WITH texts AS @log_records SELECT * FROM @parsed_texts
