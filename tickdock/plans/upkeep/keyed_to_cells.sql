SELECT row_key, 'cf1:' || field AS cell_name, cell_value
FROM keyed_store
UNPIVOT (cell_value FOR field
    IN (ask_price, ask_size, bid_price, bid_size, symbol_id, sequence, type))
