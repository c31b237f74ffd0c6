SELECT symbol_id, make_timestamptz(us) AS quote_time, bid AS bid_price, ask AS ask_price,
    max(log_time) OVER (PARTITION BY symbol_id) AS last_heard
FROM @log_quotes
QUALIFY row_number() OVER (
    PARTITION BY symbol_id
        ORDER BY row_key DESC, log_offset DESC, partition_no DESC, topic DESC) = 1
