SELECT row_key, ask_price, ask_size, bid_price, bid_size, symbol_id, sequence, type
FROM @frame_messages
WHERE reason IS NULL AND (type = 'heartbeat' OR type = 'quote' AND symbol_id IN (
    SELECT symbol_id FROM market_symbols WHERE base_asset = 'BTC' AND quote_asset = 'USD'))
QUALIFY row_number() OVER (
    PARTITION BY row_key ORDER BY received_at DESC, session_id DESC, frame_no DESC) = 1
