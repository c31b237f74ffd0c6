-- The records that are quotes with usable prices.
SELECT *, (bid + ask) / 2 AS mid FROM (
    SELECT *, try_cast(bid_price AS DOUBLE) AS bid, try_cast(ask_price AS DOUBLE) AS ask
    FROM @timed_log_quotes
    WHERE kind_of['bid_price'] IN ('integer', 'float')
        AND kind_of['ask_price'] IN ('integer', 'float')
)
WHERE symbol_id <> '' AND bid > 0 AND ask > 0 AND isfinite(bid) AND isfinite(ask)
