-- The usable quotes of the keyed table, with their listing if they have one.
SELECT *, (bid + ask) / 2 AS mid, base_asset || '/' || quote_asset AS pair,
    make_timestamp(us)::DATE AS quote_day,
    epoch_us(date_trunc('minute', make_timestamp(us))) AS minute_us,
    epoch_us(date_trunc('hour', make_timestamp(us))) AS hour_us
FROM @stored_quote_rows LEFT JOIN market_symbols USING (symbol_id)
WHERE symbol_id <> '' AND us IS NOT NULL AND bid > 0 AND ask > 0
