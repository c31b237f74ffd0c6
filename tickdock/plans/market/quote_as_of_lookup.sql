SELECT request_id, quotes.row_key AS quote_key, bid AS bid_price, ask AS ask_price,
    epoch_us(as_of) - us AS age_us
FROM read_requests asked LEFT JOIN @stored_quotes quotes
    ON asked.symbol_id = quotes.symbol_id AND us <= coalesce(epoch_us(as_of), us)
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY quotes.row_key DESC) = 1
