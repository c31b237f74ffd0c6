-- The records of type quote with a string for a symbol and a real exchange time.
SELECT * FROM (SELECT *, @key_time AS us FROM @log_messages)
WHERE type = 'quote' AND kind_of['symbol_id'] = 'string' AND us IS NOT NULL
