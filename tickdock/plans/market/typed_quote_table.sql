SELECT row_key, make_timestamptz(us) AS quote_time, symbol_id, venue, base_asset, quote_asset,
    bid AS bid_price, ask AS ask_price, bid_amount AS bid_size, ask_amount AS ask_size,
    if(regexp_full_match(sequence, '-?(0|[1-9]\d*)'), try_cast(sequence AS BIGINT), NULL)
        AS sequence
FROM @stored_quotes
