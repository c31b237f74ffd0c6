SELECT DISTINCT symbol_id, row_key AS time_exchange, bid AS bid_price, ask AS ask_price
FROM @log_quotes
