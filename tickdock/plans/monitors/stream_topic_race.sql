SELECT symbol_id, row_key AS time_exchange,
    min(log_time) FILTER (topic = 'crypto-topic') AS main_time,
    min(log_time) FILTER (topic = 'crypto_price') AS price_time,
    epoch_us(price_time) - epoch_us(main_time) AS lead_us,
    CASE
        WHEN price_time IS NULL THEN 'main_only'
        WHEN main_time IS NULL THEN 'price_only'
        WHEN main_time < price_time THEN 'main_first'
        WHEN price_time < main_time THEN 'price_first'
        ELSE 'tie'
    END AS outcome
FROM @log_quotes
WHERE topic IN ('crypto-topic', 'crypto_price')
GROUP BY symbol_id, row_key
